-- uses: feed_rows
SELECT coalesce(feed, 'all') AS platform, count(feed_rows.platform) AS raw_count,
    raw_count - count(reason) AS staging_count, staging_count AS fact_count, count(reason) AS quarantine_count,
    fact_count > 0 AS has_facts
FROM unnest(['meta', 'tiktok', 'x', 'linkedin', 'snapchat', 'pinterest', 'youtube']) AS feeds(feed)
LEFT JOIN feed_rows ON feed_rows.platform = feed
GROUP BY ROLLUP (feed)
