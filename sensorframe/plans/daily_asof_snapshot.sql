-- Each UTC midnight's latest stored row at or before it, per station.
WITH b AS (SELECT device, min("timestamp") AS lo, max("timestamp") AS hi FROM hourly_weather GROUP BY device),
m AS (
  SELECT device,
         unnest(generate_series(CASE WHEN date_trunc('day', lo) = lo THEN lo ELSE date_trunc('day', lo) + INTERVAL 1 DAY END,
                                date_trunc('day', hi), INTERVAL 1 DAY)) AS "timestamp"
  FROM b
)
SELECT m.device, m."timestamp", h.air_temperature, h.gust_windspeed, h.precipitation, h.relative_humidity,
       h.solar_radiation, h.wind_direction, h.windspeed, h.atmospheric_pressure
FROM m ASOF LEFT JOIN hourly_weather h ON h.device = m.device AND h."timestamp" <= m."timestamp"
