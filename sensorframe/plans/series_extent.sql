-- First and last timestamp of each station's rows; min and max of each metric's non-null values.
WITH long AS (SELECT device, "timestamp", metric, value FROM hourly_weather UNPIVOT INCLUDE NULLS (value FOR metric IN (air_temperature, gust_windspeed, precipitation, relative_humidity, solar_radiation, wind_direction, windspeed, atmospheric_pressure)))
SELECT device, metric, min("timestamp") OVER (PARTITION BY device) AS first_ts, max("timestamp") OVER (PARTITION BY device) AS last_ts,
       min(value) OVER (PARTITION BY device, metric) AS min_value, max(value) OVER (PARTITION BY device, metric) AS max_value
FROM long QUALIFY row_number() OVER (PARTITION BY device, metric ORDER BY "timestamp") = 1
