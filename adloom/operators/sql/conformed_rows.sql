-- All feed rows by the full rules, in their own currency.
-- uses: zoned_rows
SELECT coalesce(ad_id, 'UNKNOWN') AS ad_id, platform, timestamp_utc, coalesce(impressions, 0) AS impressions,
    coalesce(clicks, 0) AS clicks, try_cast(coalesce(spend, 0) AS DECIMAL(18, 6)) AS spend, currency_code AS currency,
    full_status AS pipeline_status, lifecycle AS ad_lifecycle_status, coalesce(video_views, 0) AS video_views,
    canonical_device AS device_type, reason
FROM zoned_rows
