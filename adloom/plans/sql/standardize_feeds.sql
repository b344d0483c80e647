-- uses: converted_rows
SELECT ad_id, platform, timestamp_utc, impressions, clicks, spend_usd AS spend, 'USD' AS currency, pipeline_status,
    ad_lifecycle_status, video_views, device_type
FROM converted_rows
