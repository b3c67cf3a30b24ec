-- Every entry of every nested (array) forecast body as one typed row.
WITH b AS (SELECT response_id, site, fetched_at, CASE WHEN json_valid(body) THEN body END AS j FROM nested_forecasts),
h AS (SELECT response_id, site, fetched_at, j FROM b WHERE j IS NOT NULL AND json_type(j) = 'ARRAY'),
x AS (SELECT response_id, site, fetched_at, unnest(range(json_array_length(j)::BIGINT)) AS idx, j FROM h),
rows AS (
  SELECT response_id, site, fetched_at, idx::INT AS idx, json_extract(j, '$[' || idx || ']') AS e FROM x 
),
typed AS (
  SELECT response_id, site, fetched_at, idx, to_timestamp(TRY_CAST(json_extract_string(e, '$.EpochDateTime') AS BIGINT)) AS "timestamp",
       TRY_CAST(json_extract_string(e, '$.Temperature.Value') AS DOUBLE) AS temp,
       TRY_CAST(json_extract_string(e, '$.DewPoint.Value') AS DOUBLE) AS dew_point,
       TRY_CAST(json_extract_string(e, '$.Wind.Speed.Value') AS DOUBLE) AS wind_speed,
       TRY_CAST(json_extract_string(e, '$.Wind.Direction.Degrees') AS DOUBLE) AS wind_deg,
       TRY_CAST(json_extract_string(e, '$.WindGust.Speed.Value') AS DOUBLE) AS wind_gust,
       TRY_CAST(json_extract_string(e, '$.UVIndex') AS DOUBLE) AS uvi,
       TRY_CAST(json_extract_string(e, '$.RelativeHumidity') AS DOUBLE) AS rh,
       TRY_CAST(json_extract_string(e, '$.TotalLiquid.Value') AS DOUBLE) AS precipitation,
       TRY_CAST(json_extract_string(e, '$.Rain.Value') AS DOUBLE) AS rain,
       TRY_CAST(json_extract_string(e, '$.Snow.Value') AS DOUBLE) AS snow,
       TRY_CAST(json_extract_string(e, '$.Ice.Value') AS DOUBLE) AS ice,
       TRY_CAST(json_extract_string(e, '$.CloudCover') AS DOUBLE) AS clouds,
       TRY_CAST(json_extract_string(e, '$.SolarIrradiance.Value') AS DOUBLE) AS solar_irradiance,
       TRY_CAST(json_extract_string(e, '$.Evapotranspiration.Value') AS DOUBLE) AS evapotranspiration
  FROM rows
)
SELECT * FROM typed
