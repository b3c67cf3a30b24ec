-- Rows that arrived within 24 hours before the latest arrival (strict lower bound), repeats kept.
SELECT msg_id, device, seq, arrived_at, payload.objectJSON AS objectJSON
FROM raw_messages
WHERE arrived_at > (SELECT max(arrived_at) FROM raw_messages) - INTERVAL 24 HOUR
