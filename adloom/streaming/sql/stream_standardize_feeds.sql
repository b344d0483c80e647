-- uses: standardize_feeds, standardize_quarantine
SELECT if(reason IS NULL, 'unified_ads', 'ads_quarantine') AS table_name, platform, timestamp_utc::DATE AS day,
    count(*) AS row_count, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
    sum(video_views)::BIGINT AS video_views, sum(spend)::DECIMAL(28, 6) AS spend
FROM (FROM standardize_feeds UNION ALL BY NAME FROM standardize_quarantine)
GROUP BY ALL
