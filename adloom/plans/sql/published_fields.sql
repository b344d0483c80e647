-- What the messages of one publishing run hold, without their JSON text.
SELECT unnest(['ad_pipeline_status', 'ad_lifecycle_events']) AS topic, ad_id AS msg_key,
    replace(strftime(timestamp_utc, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS event_time,
    unnest([pipeline_status, ad_lifecycle_status]) AS status, device_type, spend, video_views
FROM staged_ads
WHERE timestamp_utc IS NOT NULL
