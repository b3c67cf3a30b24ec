-- Min-max scaling per series fitted on training rows (all but each station's last 24 rows); zero range counts as 1.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY device ORDER BY "timestamp") AS rn, count(*) OVER (PARTITION BY device) AS n
  FROM hourly_weather
),
split AS (SELECT *, CASE WHEN rn > n - 24 THEN 'test' ELSE 'train' END AS split FROM numbered),
long AS (
  SELECT device, "timestamp", split, metric, value FROM split
  UNPIVOT INCLUDE NULLS (value FOR metric IN (air_temperature, gust_windspeed, precipitation, relative_humidity, solar_radiation, wind_direction, windspeed, atmospheric_pressure))
),
p AS (
  SELECT device, metric, min(value) AS lo, CASE WHEN max(value) - min(value) = 0 THEN 1.0 ELSE max(value) - min(value) END AS rng
  FROM long WHERE split = 'train' GROUP BY ALL
)
SELECT l.device, l.metric, l."timestamp", l.value, (l.value - p.lo) / p.rng AS scaled, l.split
FROM long l LEFT JOIN p USING (device, metric)
