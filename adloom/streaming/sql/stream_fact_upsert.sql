-- uses: status_events
SELECT platform, ad_id, event_time AS timestamp_utc, device AS device_type, impressions, clicks, spend, currency,
    video_views, count(*) OVER slot AS versions
FROM (SELECT *, coalesce(device_type, 'unknown') AS device FROM status_events)
WHERE ad_id IS NOT NULL AND platform IS NOT NULL AND event_time IS NOT NULL AND json_type(record) = 'OBJECT'
    AND NOT is_quarantined
WINDOW slot AS (PARTITION BY platform, ad_id, event_time, device)
QUALIFY arrival = max(arrival) OVER slot
