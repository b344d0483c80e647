-- The sound status messages with their fields, strictly typed and as the monitor reads them.
-- uses: message_bodies
SELECT *,
    if(json_type(body, '$.status') = 'VARCHAR', body ->> '$.status', NULL) AS status,
    coalesce(status IN ('QUARANTINED', 'QUAR', 'QRN', 'ERROR'), false) AS is_quarantined,
    if(json_type(body, '$.source_platform') = 'VARCHAR', body ->> '$.source_platform', NULL) AS platform,
    if(json_type(record, '$.device_type') = 'VARCHAR', record ->> '$.device_type', NULL) AS device_type,
    if(json_type(record, '$.currency') = 'VARCHAR', record ->> '$.currency', NULL) AS currency,
    trunc(try_cast((record -> '$.impressions')::VARCHAR AS DECIMAL(38, 12)))::BIGINT AS impressions,
    trunc(try_cast((record -> '$.clicks')::VARCHAR AS DECIMAL(38, 12)))::BIGINT AS clicks,
    trunc(try_cast((record -> '$.video_views')::VARCHAR AS DECIMAL(38, 12)))::BIGINT AS video_views,
    try_cast((record -> '$.spend')::VARCHAR AS DECIMAL(18, 6)) AS spend,
    if(json_type(record, '$.device_type') IS NULL, 'unknown', device_type) AS shown_device,
    CASE json_type(record, '$.video_views')
        WHEN 'BOOLEAN' THEN ((record ->> '$.video_views') = 'true')::BIGINT
        WHEN 'VARCHAR'
            THEN coalesce(try_cast(regexp_extract(record ->> '$.video_views', '^\s*([+-]?\d+)\s*$', 1) AS BIGINT), 0)
        ELSE coalesce(video_views, 0)
    END AS shown_views
FROM (SELECT *, body -> '$.full_record' AS record FROM message_bodies WHERE is_sound AND topic = 'ad_pipeline_status')
