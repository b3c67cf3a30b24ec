WITH long AS (
  SELECT device, timestamp, metric, value + 0.0 AS value
  FROM (UNPIVOT hourly_weather ON COLUMNS(* EXCLUDE (device, timestamp)) INTO NAME metric VALUE value)
  WHERE NOT isnan(value)
), marked AS (
  SELECT *, CASE WHEN lag(value) OVER w = value AND lag(timestamp) OVER w = timestamp - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS begins
  FROM long WINDOW w AS (PARTITION BY device, metric ORDER BY timestamp)
), runs AS (SELECT *, sum(begins) OVER (PARTITION BY device, metric ORDER BY timestamp) AS run FROM marked)
SELECT device, metric, min(timestamp) AS start, max(timestamp) AS "end", count(*) AS hours, min(value) AS value
FROM runs GROUP BY device, metric, run
HAVING count(*) >= 6 AND NOT (metric IN ('precipitation', 'solar_radiation') AND min(value) = 0)
