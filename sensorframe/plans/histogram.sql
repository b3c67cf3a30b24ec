-- Ten equal-width bins per series over non-null values; constant series widened by 0.5 each side.
WITH long AS (SELECT device, "timestamp", metric, value FROM hourly_weather UNPIVOT INCLUDE NULLS (value FOR metric IN (air_temperature, gust_windspeed, precipitation, relative_humidity, solar_radiation, wind_direction, windspeed, atmospheric_pressure))),
vals AS (SELECT * FROM long WHERE value IS NOT NULL),
rng AS (
  SELECT device, metric,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM vals GROUP BY ALL
),
r AS (SELECT *, (hi - lo) / 10 AS w FROM rng),
counts AS (
  SELECT v.device, v.metric, least(floor((v.value - r.lo) / r.w)::INT + 1, 10) AS bin, count(*) AS n
  FROM vals v JOIN r USING (device, metric) GROUP BY ALL
),
bins AS (SELECT r.*, b.bin FROM r, range(1, 11) b(bin))
SELECT b.device, b.metric, b.bin::INT AS bin, b.lo + (b.bin - 1) * b.w AS lower, b.lo + b.bin * b.w AS upper, coalesce(c.n, 0) AS count
FROM bins b LEFT JOIN counts c USING (device, metric, bin)
