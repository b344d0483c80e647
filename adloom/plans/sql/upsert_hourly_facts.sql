-- uses: standardize_feeds
WITH sides AS (
    SELECT is_new, platform, ad_id, timestamp_utc, coalesce(device_type, 'unknown') AS device_type,
        coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(video_views), 0)::BIGINT AS video_views,
        coalesce(sum(spend) FILTER (currency = 'USD'), 0)::DECIMAL(28, 6) AS spend_usd
    FROM (SELECT false AS is_new, * FROM staged_ads UNION BY NAME SELECT true AS is_new, * FROM standardize_feeds)
    WHERE timestamp_utc IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (is_new),
    CASE WHEN count(*) OVER slot = 2 THEN 'updated' WHEN is_new THEN 'inserted' ELSE 'kept' END AS action
FROM sides
WINDOW slot AS (PARTITION BY platform, ad_id, timestamp_utc, device_type)
QUALIFY is_new = bool_or(is_new) OVER slot
