-- uses: standardize_feeds
WITH sides AS (
    SELECT is_new, platform, timestamp_utc::DATE AS day, count(*) AS row_count,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(spend) FILTER (currency = 'USD'), 0)::DECIMAL(28, 6) AS spend_usd
    FROM (SELECT false AS is_new, * FROM staged_ads UNION ALL BY NAME SELECT true AS is_new, * FROM standardize_feeds)
    WHERE timestamp_utc IS NOT NULL
    GROUP BY ALL
)
SELECT platform, day, CASE WHEN count(*) = 2 THEN 'replaced' WHEN bool_or(is_new) THEN 'added'
    ELSE 'kept' END AS action,
    max(if(is_new, 0, row_count)) AS rows_before, last(row_count ORDER BY is_new) AS rows_after,
    last(impressions ORDER BY is_new) AS impressions, last(spend_usd ORDER BY is_new) AS spend_usd
FROM sides
GROUP BY ALL
