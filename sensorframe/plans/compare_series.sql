-- Difference of average_accuracy between the first two site names (sort order) on shared days.
WITH n AS (SELECT DISTINCT name FROM forecast_scores ORDER BY name LIMIT 2),
a AS (SELECT "time", average_accuracy AS x FROM forecast_scores WHERE name = (SELECT min(name) FROM n)),
b AS (SELECT "time", average_accuracy AS y FROM forecast_scores WHERE name = (SELECT max(name) FROM n) AND (SELECT count(*) FROM n) = 2)
SELECT "time", x, y, x - y AS diff FROM a JOIN b USING ("time")
