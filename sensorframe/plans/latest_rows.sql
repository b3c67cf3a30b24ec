-- The ten latest stored rows of every station, rank 1 = latest.
SELECT device, rank::INT AS rank, "timestamp", air_temperature, gust_windspeed, precipitation, relative_humidity,
       solar_radiation, wind_direction, windspeed, atmospheric_pressure
FROM (SELECT *, row_number() OVER (PARTITION BY device ORDER BY "timestamp" DESC) AS rank FROM hourly_weather)
WHERE rank <= 10
