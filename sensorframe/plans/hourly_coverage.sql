-- Hours per device and UTC day with at least one usable first delivery, over each device's first to last usable day.
WITH firsts AS (
  SELECT * FROM (SELECT m.*, row_number() OVER (PARTITION BY msg_id ORDER BY seq) AS rn FROM raw_messages m) WHERE rn = 1
),
usable AS (
  SELECT f.device, date_trunc('day', f.arrived_at) AS d, date_trunc('hour', f.arrived_at) AS h
  FROM firsts f JOIN devices dv ON dv.device = f.device
  WHERE dv.feed IN ('soil_probe', 'soil_profile', 'chlorine', 'water_quality', 'multichannel', 'weather_station')
    AND f.payload.objectJSON IS NOT NULL
    AND json_valid(regexp_replace(f.payload.objectJSON, ':\s*NaN\b', ': null', 'g'))
    AND json_type(regexp_replace(f.payload.objectJSON, ':\s*NaN\b', ': null', 'g')) = 'OBJECT'
),
per_day AS (SELECT device, d, count(DISTINCT h) AS hours FROM usable GROUP BY ALL),
days AS (SELECT device, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM per_day GROUP BY device)
SELECT days.device, CAST(days.d AS DATE) AS day, coalesce(p.hours, 0)::INT AS hours, coalesce(p.hours, 0) / 24.0 AS coverage
FROM days LEFT JOIN per_day p USING (device, d)
