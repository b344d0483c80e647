-- uses: lifecycle_events
SELECT date_trunc('hour', event_time) AS hour_start, device_type, count(*) AS events,
    coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(video_views), 0)::BIGINT AS video_views
FROM lifecycle_events
WHERE event_time IS NOT NULL
GROUP BY ALL
