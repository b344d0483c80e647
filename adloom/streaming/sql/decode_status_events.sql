-- uses: status_events
SELECT msg_partition, msg_offset, ad_id, time_text AS event_time,
    if(json_exists(body, '$.status'), status, 'UNKNOWN') AS status, platform AS source_platform,
    shown_device AS device_type, shown_views AS video_views
FROM status_events
