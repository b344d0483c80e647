-- uses: lifecycle_events
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (
        PARTITION BY ad_id ORDER BY event_time
    ) + INTERVAL 3 HOUR AS follows_pause
    FROM lifecycle_events
    WHERE ad_id IS NOT NULL AND event_time IS NOT NULL AND impressions >= 1
)
SELECT ad_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
    sum(impressions)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY ad_id ORDER BY event_time) AS pauses FROM marked)
GROUP BY ad_id, pauses
