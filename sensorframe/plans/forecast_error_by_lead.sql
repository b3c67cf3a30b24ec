-- Forecast temperature error against the mean observed station temperature, per source, site and lead hours.
WITH fb AS (SELECT site, fetched_at, CASE WHEN json_valid(body) THEN body END AS j FROM flat_forecasts),
fh AS (
  SELECT site, fetched_at, json_extract(j, '$.hourly') AS hourly FROM fb
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.hourly') = 'ARRAY'
    AND json_extract(j, '$.cod') IS NULL AND json_extract(j, '$.message') IS NULL
),
fx AS (SELECT site, fetched_at, unnest(range(json_array_length(hourly)::BIGINT)) AS idx, hourly FROM fh),
fe AS (SELECT site, fetched_at, json_extract(hourly, '$[' || idx || ']') AS e FROM fx),
flat AS (
  SELECT 'flat' AS source, site, fetched_at, to_timestamp(TRY_CAST(json_extract_string(e, '$.dt') AS BIGINT)) AS "timestamp",
         TRY_CAST(json_extract_string(e, '$.temp') AS DOUBLE) AS temp
  FROM fe
),
nb AS (SELECT site, fetched_at, CASE WHEN json_valid(body) THEN body END AS j FROM nested_forecasts),
nh AS (SELECT site, fetched_at, j FROM nb WHERE j IS NOT NULL AND json_type(j) = 'ARRAY'),
nx AS (SELECT site, fetched_at, unnest(range(json_array_length(j)::BIGINT)) AS idx, j FROM nh),
ne AS (SELECT site, fetched_at, json_extract(j, '$[' || idx || ']') AS e FROM nx),
nested AS (
  SELECT 'nested' AS source, site, fetched_at, to_timestamp(TRY_CAST(json_extract_string(e, '$.EpochDateTime') AS BIGINT)) AS "timestamp",
         TRY_CAST(json_extract_string(e, '$.Temperature.Value') AS DOUBLE) AS temp
  FROM ne
),
fc AS (SELECT * FROM flat UNION ALL SELECT * FROM nested),
obs AS (
  SELECT d.site, h."timestamp", avg(h.air_temperature) AS observed
  FROM hourly_weather h JOIN devices d USING (device) WHERE h.air_temperature IS NOT NULL GROUP BY ALL
)
SELECT source, site, floor((epoch_us(f."timestamp") - epoch_us(date_trunc('hour', fetched_at))) / 3600000000)::INT AS lead,
       count(*) AS n, avg(abs(temp - observed)) AS mae, avg(temp - observed) AS bias
FROM fc f JOIN obs o USING (site, "timestamp")
WHERE temp IS NOT NULL AND f."timestamp" IS NOT NULL
GROUP BY ALL
