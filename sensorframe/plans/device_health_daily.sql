-- Daily landing and quality counts per device and UTC day of arrival.
WITH r AS (
  SELECT *, CAST(arrived_at AS DATE) AS day, payload.objectJSON AS j FROM raw_messages
),
firsts AS (
  SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY device, day, msg_id ORDER BY seq) AS rn FROM r) WHERE rn = 1
),
fq AS (
  SELECT device, day, msg_id, arrived_at,
         NOT coalesce(CASE WHEN json_valid(regexp_replace(j, ':\s*NaN\b', ': null', 'g'))
                           THEN json_type(regexp_replace(j, ':\s*NaN\b', ': null', 'g')) = 'OBJECT' END, false) AS broken,
         epoch_us(landed_at) - epoch_us(arrived_at) > 24 * 3600 * 1000000::BIGINT AS late
  FROM firsts
),
base AS (
  SELECT device, day, count(*) AS rows, count(DISTINCT msg_id) AS messages, count(DISTINCT seq) AS seqs FROM r GROUP BY ALL
),
q AS (SELECT device, day, count(*) FILTER (WHERE broken) AS broken, count(*) FILTER (WHERE late) AS late FROM fq GROUP BY ALL),
c AS (
  SELECT device, day, count(*) AS clashes FROM (
    SELECT device, day, arrived_at FROM fq GROUP BY ALL HAVING count(DISTINCT msg_id) >= 2
  ) GROUP BY ALL
)
SELECT b.device, b.day, b.rows, b.messages, b.rows - b.seqs AS repeats, b.seqs - b.messages AS redeliveries,
       q.broken, coalesce(c.clashes, 0) AS clashes, q.late
FROM base b JOIN q USING (device, day) LEFT JOIN c USING (device, day)
