-- uses: feed_rows
WITH days AS (
    SELECT platform, clock_time::DATE AS day, count(*) AS row_count, count(*) FILTER (reason = 'status') AS quarantined,
        count(*) FILTER (ad_id IS NULL) AS no_ad,
        count(*) FILTER (impressions IS NULL OR clicks IS NULL OR spend IS NULL) AS incomplete,
        count(*) FILTER (
            impressions < 0 OR clicks < 0 OR spend < 0 OR video_views < 0 OR clicks > impressions
        ) AS impossible
    FROM feed_rows
    GROUP BY ALL
)
SELECT today.*, today.quarantined / today.row_count AS quarantine_rate,
    sum(earlier.quarantined) / sum(earlier.row_count) AS prior_rate,
    coalesce(
        today.quarantined * sum(earlier.row_count) > 2 * sum(earlier.quarantined) * today.row_count, false
    ) AS alert
FROM days AS today
LEFT JOIN days AS earlier ON earlier.platform = today.platform AND today.day - earlier.day BETWEEN 1 AND 7
GROUP BY today.platform, today.day, today.row_count, today.quarantined, today.no_ad, today.incomplete, today.impossible
