-- Per station in time order: the last ceil(0.2 * n) rows are test, the rest train.
SELECT device, "timestamp", rn AS row_number, CASE WHEN rn > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM (SELECT device, "timestamp", row_number() OVER (PARTITION BY device ORDER BY "timestamp") AS rn,
             count(*) OVER (PARTITION BY device) AS n FROM hourly_weather)
