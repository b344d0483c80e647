-- uses: announcements
WITH accepted AS (
    SELECT * FROM announcements QUALIFY event_time = max(event_time) OVER (PARTITION BY ad_id ORDER BY arrival)
),
changes AS (
    SELECT *, lag(lifecycle_status) OVER (PARTITION BY ad_id ORDER BY arrival) AS from_status
    FROM accepted
    QUALIFY from_status IS DISTINCT FROM lifecycle_status
)
SELECT ad_id, row_number() OVER (PARTITION BY ad_id ORDER BY arrival) AS change_no, from_status,
    lifecycle_status AS to_status, event_time, msg_partition, msg_offset
FROM changes
