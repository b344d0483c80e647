-- uses: message_bodies
SELECT topic, msg_partition, msg_offset, arrived_at,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN text IS NULL THEN 'not_utf8'
        WHEN body IS NULL THEN 'not_json'
        WHEN NOT is_sound THEN 'not_object'
        WHEN ad_id IS NULL THEN 'no_ad'
        WHEN event_time IS NULL THEN 'no_time'
    END AS reason,
    octet_length(msg_value)::INT AS value_bytes
FROM message_bodies
WHERE reason IS NOT NULL
