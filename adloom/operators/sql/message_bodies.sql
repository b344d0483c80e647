-- Every message with its text, its JSON body and its top-level fields.
-- uses: white_space
WITH parsed AS (
    SELECT *, try(decode(msg_value)) AS text,
        CASE WHEN json_valid(text) THEN regexp_replace(text, '": ?NaN\b', '": null', 'g')::JSON END AS body
    FROM topic_messages
),
lifted AS (
    SELECT *, (arrived_at, msg_partition, msg_offset) AS arrival, json_type(body) = 'OBJECT' AS is_sound,
        if(json_type(body, '$.ad_id') = 'VARCHAR', body ->> '$.ad_id', NULL) AS ad_id,
        if(json_type(body, '$.timestamp') = 'VARCHAR', body ->> '$.timestamp', NULL) AS time_text
    FROM parsed
)
SELECT * EXCLUDE (parts),
    try_strptime(replace(parts.day, '/', '-') || ' ' || parts.clock, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
    - to_minutes(
        if(length(parts.shift) = 6, parts.shift[1:3]::INT * 60 + (parts.shift[1] || parts.shift[5:6])::INT, 0)
    ) AS event_time
FROM (
    SELECT *,
        regexp_extract(
            trim(time_text, (FROM white_space)),
            '^(\d{4}(?:-\d\d-|/\d\d/)\d\d)[ T](\d\d:\d\d(?::\d\d)?)(Z|[+-]\d\d:\d\d)?$',
            ['day', 'clock', 'shift']
        ) AS parts
    FROM lifted
)
