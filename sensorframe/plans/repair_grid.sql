-- Series with a missing hourly tick are put on the grid and carried forward; others are returned as stored.
WITH b AS (SELECT device, min("timestamp") AS lo, max("timestamp") AS hi, count(DISTINCT "timestamp") AS n FROM hourly_weather GROUP BY device),
grid AS (SELECT device, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS "timestamp" FROM b),
gappy AS (SELECT device FROM grid GROUP BY device HAVING count(*) > 0 AND EXISTS (
            SELECT 1 FROM grid g2 ANTI JOIN hourly_weather h USING (device, "timestamp") WHERE g2.device = grid.device)),
on_grid AS (
  SELECT g.device, g."timestamp", h.* EXCLUDE (device, "timestamp")
  FROM grid g JOIN gappy USING (device) LEFT JOIN hourly_weather h USING (device, "timestamp")
),
long_g AS (
  SELECT device, "timestamp", metric, value FROM on_grid
  UNPIVOT INCLUDE NULLS (value FOR metric IN (air_temperature, gust_windspeed, precipitation, relative_humidity, solar_radiation, wind_direction, windspeed, atmospheric_pressure))
),
filled AS (
  SELECT device, metric, "timestamp",
         last_value(value IGNORE NULLS) OVER (PARTITION BY device, metric ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v,
         value AS stored
  FROM long_g
),
whole AS (SELECT device, "timestamp", metric, value FROM hourly_weather UNPIVOT INCLUDE NULLS (value FOR metric IN (air_temperature, gust_windspeed, precipitation, relative_humidity, solar_radiation, wind_direction, windspeed, atmospheric_pressure)))
SELECT device, metric, "timestamp", v AS value, (stored IS NULL AND v IS NOT NULL) AS filled FROM filled
UNION ALL
SELECT device, metric, "timestamp", value, false FROM whole WHERE device NOT IN (SELECT device FROM gappy)
