-- Dense hourly grid per station; each NULL takes the next non-null value of its column.
WITH b AS (SELECT device, min("timestamp") AS lo, max("timestamp") AS hi FROM hourly_weather GROUP BY device),
grid AS (SELECT device, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS "timestamp" FROM b),
dense AS (SELECT g.device, g."timestamp", h.* EXCLUDE (device, "timestamp") FROM grid g LEFT JOIN hourly_weather h USING (device, "timestamp"))
SELECT device, "timestamp",
  first_value(air_temperature IGNORE NULLS) OVER w AS air_temperature,
  first_value(gust_windspeed IGNORE NULLS) OVER w AS gust_windspeed,
  first_value(precipitation IGNORE NULLS) OVER w AS precipitation,
  first_value(relative_humidity IGNORE NULLS) OVER w AS relative_humidity,
  first_value(solar_radiation IGNORE NULLS) OVER w AS solar_radiation,
  first_value(wind_direction IGNORE NULLS) OVER w AS wind_direction,
  first_value(windspeed IGNORE NULLS) OVER w AS windspeed,
  first_value(atmospheric_pressure IGNORE NULLS) OVER w AS atmospheric_pressure
FROM dense
WINDOW w AS (PARTITION BY device ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
