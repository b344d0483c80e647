-- uses: message_bodies
SELECT ad_id, event_time, count(*) FILTER (topic = 'ad_pipeline_status') AS status_messages,
    count(*) FILTER (topic = 'ad_lifecycle_events') AS lifecycle_messages,
    CASE
        WHEN lifecycle_messages = 0 THEN 'status_only'
        WHEN status_messages = 0 THEN 'lifecycle_only'
        ELSE 'uneven'
    END AS outcome,
    max(arrived_at) AS last_arrived_at
FROM message_bodies
WHERE is_sound AND ad_id IS NOT NULL AND event_time IS NOT NULL
    AND topic IN ('ad_pipeline_status', 'ad_lifecycle_events')
GROUP BY ad_id, event_time
HAVING status_messages <> lifecycle_messages
