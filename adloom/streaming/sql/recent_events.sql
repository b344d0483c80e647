-- uses: status_events
SELECT (row_number() OVER (ORDER BY arrival DESC))::INT AS position, time_text AS event_time,
    platform AS source_platform,
    shown_device AS device_type, shown_views AS video_views, status, ad_id
FROM status_events
QUALIFY position <= 20
