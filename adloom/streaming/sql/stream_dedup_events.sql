SELECT topic, msg_partition, msg_offset, arrived_at, octet_length(msg_value)::INT AS value_bytes
FROM topic_messages
WHERE msg_value IS NOT NULL
WINDOW copies AS (PARTITION BY topic, msg_value ORDER BY arrived_at, msg_partition, msg_offset)
QUALIFY coalesce(arrived_at > lag(arrived_at) OVER copies + INTERVAL 24 HOUR, true)
