-- uses: transform_feeds_sql
SELECT unnest(['ad_pipeline_status', 'ad_lifecycle_events']) AS topic, ad_id AS msg_key, count(*) AS messages,
    sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(spend)::DECIMAL(28, 6) AS spend,
    sum(video_views)::BIGINT AS video_views, min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time
FROM transform_feeds_sql
GROUP BY ad_id
