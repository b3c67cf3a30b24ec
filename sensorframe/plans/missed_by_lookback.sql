-- First deliveries whose first daily run (00:05 in Athens) at or after landing is 24 h or more after arrival.
WITH firsts AS (
  SELECT msg_id, device, landed_at, arrived_at, epoch_us(landed_at) AS landed, epoch_us(arrived_at) AS arrived
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY seq) AS rn FROM raw_messages) WHERE rn = 1
),
days AS (SELECT *, CAST(timezone('Europe/Athens', make_timestamptz(landed)) AS DATE) AS day FROM firsts),
runs AS (
  SELECT *, epoch_us(timezone('Europe/Athens', day + INTERVAL '5 minutes')) AS today,
         epoch_us(timezone('Europe/Athens', day + INTERVAL '1 day 5 minutes')) AS tomorrow
  FROM days
)
SELECT msg_id, device, arrived_at, landed_at, (landed - arrived) / 1e6 AS delay
FROM runs WHERE (CASE WHEN landed <= today THEN today ELSE tomorrow END) - arrived >= 24 * 3600 * 1000000::BIGINT
