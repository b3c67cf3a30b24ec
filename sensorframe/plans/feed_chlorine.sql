-- Hourly cleaned chlorine and water temperature per chlorine device (whole table, no lookback).
WITH firsts AS (
  SELECT * FROM (
    SELECT m.*, row_number() OVER (PARTITION BY msg_id ORDER BY seq) AS rn FROM raw_messages m
  ) WHERE rn = 1
),
usable AS (
  SELECT f.msg_id, f.device, f.arrived_at, f.seq,
         regexp_replace(f.payload.objectJSON, ':\s*NaN\b', ': null', 'g') AS j
  FROM firsts f JOIN devices d ON d.device = f.device
  WHERE d.feed = 'chlorine' AND f.payload.objectJSON IS NOT NULL
),
objects AS (
  SELECT * FROM usable WHERE json_valid(j) AND json_type(j) = 'OBJECT'
),
top AS (
  SELECT o.msg_id, e.key AS k, e.value AS v, e.type AS t, e.id AS pos FROM objects o, json_each(o.j) e
),
flat AS (
  SELECT msg_id, k AS field, v, pos * 100000 AS ord FROM top WHERE t <> 'OBJECT'
  UNION ALL
  SELECT top.msg_id, top.k || '.' || n.key, n.value, top.pos * 100000 + n.id FROM top, json_each(top.v) n WHERE top.t = 'OBJECT'
),
fields AS (
  SELECT msg_id, field, CASE WHEN json_type(v) = 'NULL' THEN NULL ELSE v ->> '$' END AS txt
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id, field ORDER BY ord DESC) AS rk FROM flat) WHERE rk = 1
),
rules AS (SELECT * FROM metric_rules WHERE feed = 'chlorine'),
newest AS (
  SELECT * FROM (
    SELECT o.*, row_number() OVER (PARTITION BY device, arrived_at ORDER BY seq DESC) AS rn FROM objects o
  ) WHERE rn = 1
),
vals AS (
  SELECT n.device, n.arrived_at, r.metric, TRY_CAST(f.txt AS DOUBLE) AS x, r.lo, r.hi
  FROM newest n JOIN fields f ON f.msg_id = n.msg_id JOIN rules r ON r.raw_field = f.field
),
masked AS (
  SELECT device, arrived_at, metric,
         CASE WHEN isnan(x) THEN NULL WHEN (lo IS NULL OR x >= lo) AND (hi IS NULL OR x <= hi) THEN x END AS x
  FROM vals
),
kept AS (SELECT device, date_trunc('hour', arrived_at) AS ts FROM newest GROUP BY ALL),
hourly AS (
  SELECT device, date_trunc('hour', arrived_at) AS ts, avg(x) FILTER (WHERE metric = 'chlorine') AS "chlorine", avg(x) FILTER (WHERE metric = 'temperatureSensor') AS "temperatureSensor" FROM masked GROUP BY ALL
),
grid AS (
  SELECT device, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM kept GROUP BY device
),
dense AS (
  SELECT g.device, g.ts, h."chlorine", h."temperatureSensor" FROM grid g LEFT JOIN hourly h USING (device, ts)
),
filled AS (
  SELECT device, ts AS "timestamp", first_value("chlorine" IGNORE NULLS) OVER w AS "chlorine", first_value("temperatureSensor" IGNORE NULLS) OVER w AS "temperatureSensor"
  FROM dense
  WINDOW w AS (PARTITION BY device ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT * FROM filled WHERE "chlorine" IS NOT NULL OR "temperatureSensor" IS NOT NULL
