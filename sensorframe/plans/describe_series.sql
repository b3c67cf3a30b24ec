-- count, mean, sample std, min, interpolated quartiles and max of every stored (device, metric) series.
WITH long AS (SELECT device, "timestamp", metric, value FROM hourly_weather UNPIVOT INCLUDE NULLS (value FOR metric IN (air_temperature, gust_windspeed, precipitation, relative_humidity, solar_radiation, wind_direction, windspeed, atmospheric_pressure)))
SELECT device, metric, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long GROUP BY device, metric
