-- Additive period-7 decomposition of each site's daily (as-of at midnight) average_accuracy.
WITH b AS (SELECT name, min("time") AS lo, max("time") AS hi FROM forecast_scores GROUP BY name),
m AS (
  SELECT name, unnest(generate_series(CASE WHEN date_trunc('day', lo) = lo THEN lo ELSE date_trunc('day', lo) + INTERVAL 1 DAY END,
                                      date_trunc('day', hi), INTERVAL 1 DAY)) AS "time"
  FROM b
),
daily AS (
  SELECT m.name, m."time", s.average_accuracy AS observed
  FROM m ASOF LEFT JOIN forecast_scores s ON s.name = m.name AND s."time" <= m."time"
),
ok AS (SELECT name FROM daily GROUP BY name HAVING count(*) >= 14 AND count(*) FILTER (WHERE observed IS NULL) = 0),
d AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.name ORDER BY d."time") - 1 AS i FROM daily d JOIN ok USING (name)
),
t AS (
  SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(observed) OVER w END AS trend, i % 7 AS phase
  FROM d WINDOW w AS (PARTITION BY name ORDER BY i ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
),
pm AS (SELECT name, phase, avg(observed - trend) AS m FROM t GROUP BY ALL),
s AS (SELECT name, phase, m - avg(m) OVER (PARTITION BY name) AS seasonal FROM pm)
SELECT t.name, t."time", t.observed, t.trend, s.seasonal, t.observed - t.trend - s.seasonal AS residual
FROM t JOIN s USING (name, phase)
