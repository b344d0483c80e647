-- The true numbers that the summary of heavy keys estimates.
SELECT topic, lower(hex(msg_key)) AS key_hex, (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS keyed_messages,
    count(*) AS messages
FROM topic_messages
WHERE msg_key IS NOT NULL
GROUP BY topic, msg_key
