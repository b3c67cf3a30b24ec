-- Hourly ticks from each station's first to last timestamp that no stored row carries.
WITH b AS (SELECT device, min("timestamp") AS lo, max("timestamp") AS hi FROM hourly_weather GROUP BY device),
grid AS (SELECT device, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS "timestamp" FROM b)
SELECT g.device, g."timestamp" FROM grid g ANTI JOIN hourly_weather h USING (device, "timestamp")
