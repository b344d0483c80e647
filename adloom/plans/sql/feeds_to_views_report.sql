-- uses: standardize_feeds
SELECT platform, device_type, count(*) AS facts, sum(video_views)::BIGINT AS total_views,
    sum(spend)::DECIMAL(28, 6) AS spend_usd, min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time
FROM standardize_feeds
GROUP BY ALL
