-- The sound lifecycle messages with their fields.
-- uses: white_space, message_bodies
SELECT *,
    upper(
        trim(
            if(json_type(body, '$.lifecycle_status') = 'VARCHAR', body ->> '$.lifecycle_status', NULL),
            (FROM white_space)
        )
    ) AS lifecycle_status,
    if(json_type(body, '$.device_type') = 'VARCHAR', body ->> '$.device_type', NULL) AS device_type,
    trunc(try_cast((body -> '$.metrics.impressions')::VARCHAR AS DECIMAL(38, 12)))::BIGINT AS impressions,
    trunc(try_cast((body -> '$.metrics.clicks')::VARCHAR AS DECIMAL(38, 12)))::BIGINT AS clicks,
    trunc(try_cast((body -> '$.metrics.video_views')::VARCHAR AS DECIMAL(38, 12)))::BIGINT AS video_views
FROM message_bodies
WHERE is_sound AND topic = 'ad_lifecycle_events'
