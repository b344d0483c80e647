SELECT topic, msg_partition, lag(msg_offset) OVER log + 1 AS first_missing,
    msg_offset - first_missing AS missing_offsets, lag(arrived_at) OVER log AS last_arrival, arrived_at AS next_arrival
FROM topic_messages
WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_offsets > 0
