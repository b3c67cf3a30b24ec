-- Flag ticks of each (grid-repaired, forward-filled) series above 0.99*max or below 1.01*min; report stored ticks.
WITH b AS (SELECT device, min("timestamp") AS lo, max("timestamp") AS hi FROM hourly_weather GROUP BY device),
grid AS (SELECT device, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS "timestamp" FROM b),
gappy AS (SELECT DISTINCT g.device FROM grid g ANTI JOIN hourly_weather h USING (device, "timestamp")),
on_grid AS (
  SELECT g.device, g."timestamp", h.* EXCLUDE (device, "timestamp")
  FROM grid g JOIN gappy USING (device) LEFT JOIN hourly_weather h USING (device, "timestamp")
),
long_g AS (
  SELECT device, "timestamp", metric, value FROM on_grid
  UNPIVOT INCLUDE NULLS (value FOR metric IN (air_temperature, gust_windspeed, precipitation, relative_humidity, solar_radiation, wind_direction, windspeed, atmospheric_pressure))
),
filled AS (
  SELECT device, metric, "timestamp", value AS stored,
         last_value(value IGNORE NULLS) OVER (PARTITION BY device, metric ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM long_g
),
whole AS (
  SELECT device, metric, "timestamp", value AS stored, value AS v FROM (
    SELECT * FROM hourly_weather WHERE device NOT IN (SELECT device FROM gappy)
  ) UNPIVOT INCLUDE NULLS (value FOR metric IN (air_temperature, gust_windspeed, precipitation, relative_humidity, solar_radiation, wind_direction, windspeed, atmospheric_pressure))
),
rep AS (SELECT * FROM filled UNION ALL SELECT * FROM whole),
s AS (SELECT device, metric, max(v) AS mx, min(v) AS mn FROM rep GROUP BY ALL)
SELECT r.device, r.metric, r."timestamp", r.stored AS value
FROM rep r JOIN s USING (device, metric)
SEMI JOIN hourly_weather h ON h.device = r.device AND h."timestamp" = r."timestamp"
WHERE r.v > 0.99 * s.mx OR r.v < 1.01 * s.mn
