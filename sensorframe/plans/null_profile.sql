-- NULL cells per station and column, plus '*' = the sum over the eight columns.
WITH long AS (SELECT device, "timestamp", metric, value FROM hourly_weather UNPIVOT INCLUDE NULLS (value FOR metric IN (air_temperature, gust_windspeed, precipitation, relative_humidity, solar_radiation, wind_direction, windspeed, atmospheric_pressure))),
per AS (
  SELECT device, metric, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_cells FROM long GROUP BY ALL
)
SELECT device, metric, rows, null_cells FROM per
UNION ALL
SELECT device, '*', max(rows), sum(null_cells)::BIGINT FROM per GROUP BY device
