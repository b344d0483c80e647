-- uses: status_events
SELECT platform, date_trunc('hour', arrived_at) - to_hours(hours_back) AS window_start, count(*) AS events,
    count(*) FILTER (is_quarantined) AS quarantined, count(*) >= 10 AND quarantined * 5 >= count(*) AS alert
FROM (SELECT platform, arrived_at, is_quarantined, unnest(range(6)) AS hours_back FROM status_events)
GROUP BY platform, window_start
