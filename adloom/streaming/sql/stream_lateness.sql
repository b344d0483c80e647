-- uses: status_events
SELECT platform, arrived_at::DATE AS arrival_day,
    CASE
        WHEN arrived_at < event_time THEN 'early'
        WHEN arrived_at < event_time + INTERVAL 3 HOUR THEN 'on_time'
        WHEN arrived_at < event_time + INTERVAL 24 HOUR THEN 'same_day'
        WHEN arrived_at < event_time + INTERVAL 168 HOUR THEN 'same_week'
        ELSE 'older'
    END AS band,
    count(*) AS events, max(date_sub('second', event_time, arrived_at)) AS max_delay_seconds
FROM status_events
WHERE event_time IS NOT NULL
GROUP BY ALL
