-- Every hourly entry of every usable flat forecast body as one typed row.
WITH b AS (SELECT response_id, site, fetched_at, CASE WHEN json_valid(body) THEN body END AS j FROM flat_forecasts),
h AS (
  SELECT response_id, site, fetched_at, json_extract(j, '$.hourly') AS hourly FROM b
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.hourly') = 'ARRAY'
    AND json_extract(j, '$.cod') IS NULL AND json_extract(j, '$.message') IS NULL
),
x AS (SELECT response_id, site, fetched_at, unnest(range(json_array_length(hourly)::BIGINT)) AS idx, hourly FROM h),
rows AS (
  SELECT response_id, site, fetched_at, idx::INT AS idx, json_extract(hourly, '$[' || idx || ']') AS e FROM x 
),
typed AS (
  SELECT response_id, site, fetched_at, idx, to_timestamp(TRY_CAST(json_extract_string(e, '$.dt') AS BIGINT)) AS "timestamp",
       TRY_CAST(json_extract_string(e, '$.temp') AS DOUBLE) AS temp,
       TRY_CAST(json_extract_string(e, '$.pressure') AS DOUBLE) AS pressure,
       TRY_CAST(json_extract_string(e, '$.humidity') AS DOUBLE) AS humidity,
       TRY_CAST(json_extract_string(e, '$.dew_point') AS DOUBLE) AS dew_point,
       TRY_CAST(json_extract_string(e, '$.uvi') AS DOUBLE) AS uvi,
       TRY_CAST(json_extract_string(e, '$.clouds') AS DOUBLE) AS clouds,
       TRY_CAST(json_extract_string(e, '$.visibility') AS DOUBLE) AS visibility,
       TRY_CAST(json_extract_string(e, '$.wind_speed') AS DOUBLE) AS wind_speed,
       TRY_CAST(json_extract_string(e, '$.wind_deg') AS DOUBLE) AS wind_deg,
       TRY_CAST(json_extract_string(e, '$.wind_gust') AS DOUBLE) AS wind_gust
  FROM rows
)
SELECT * FROM typed
