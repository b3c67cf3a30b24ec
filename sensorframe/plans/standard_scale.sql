-- z-scores per series with the mean and population standard deviation; 0 when the deviation is 0.
WITH long AS (SELECT device, "timestamp", metric, value FROM hourly_weather UNPIVOT INCLUDE NULLS (value FOR metric IN (air_temperature, gust_windspeed, precipitation, relative_humidity, solar_radiation, wind_direction, windspeed, atmospheric_pressure))),
p AS (SELECT device, metric, avg(value) AS mu, stddev_pop(value) AS sd FROM long GROUP BY ALL)
SELECT l.device, l.metric, l."timestamp", l.value,
       CASE WHEN l.value IS NULL THEN NULL WHEN p.sd = 0 THEN 0.0 ELSE (l.value - p.mu) / p.sd END AS z
FROM long l JOIN p USING (device, metric)
