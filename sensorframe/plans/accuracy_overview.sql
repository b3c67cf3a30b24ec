-- NULL cells per site in the columns whose name contains 'accuracy', plus their sum as '*'.
WITH long AS (
  SELECT name, "column", is_null FROM (
    SELECT name,
           average_accuracy IS NULL AS average_accuracy, max_temperature_accuracy IS NULL AS max_temperature_accuracy,
           min_temperature_accuracy IS NULL AS min_temperature_accuracy, wind_speed_accuracy IS NULL AS wind_speed_accuracy,
           max_temperature_accuracy_max IS NULL AS max_temperature_accuracy_max,
           min_temperature_accuracy_max IS NULL AS min_temperature_accuracy_max,
           wind_speed_accuracy_max IS NULL AS wind_speed_accuracy_max,
           wind_gust_speed_accuracy IS NULL AS wind_gust_speed_accuracy
    FROM forecast_scores
  ) UNPIVOT (is_null FOR "column" IN (average_accuracy, max_temperature_accuracy, min_temperature_accuracy, wind_speed_accuracy,
                                      max_temperature_accuracy_max, min_temperature_accuracy_max, wind_speed_accuracy_max,
                                      wind_gust_speed_accuracy))
)
SELECT name, "column", count(*) FILTER (WHERE is_null) AS null_cells FROM long GROUP BY ALL
UNION ALL
SELECT name, '*', count(*) FILTER (WHERE is_null) FROM long GROUP BY name
