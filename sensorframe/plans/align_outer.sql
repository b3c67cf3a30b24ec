-- average_accuracy of the first two site names (sort order) side by side over the union of their days.
WITH n AS (SELECT DISTINCT name FROM forecast_scores ORDER BY name LIMIT 2),
a AS (SELECT "time", average_accuracy AS x FROM forecast_scores WHERE name = (SELECT min(name) FROM n)),
b AS (SELECT "time", average_accuracy AS y FROM forecast_scores WHERE name = (SELECT max(name) FROM n) AND (SELECT count(*) FROM n) = 2)
SELECT coalesce(a."time", b."time") AS "time", x, y FROM a FULL JOIN b ON a."time" = b."time"
