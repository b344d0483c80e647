-- uses: announcements
SELECT ad_id, lifecycle_status, event_time AS status_time, arrived_at,
    min(event_time) OVER (PARTITION BY ad_id) AS first_time, count(*) OVER (PARTITION BY ad_id) AS events
FROM announcements
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY event_time DESC, arrival DESC) = 1
