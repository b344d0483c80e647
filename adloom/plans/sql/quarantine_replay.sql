-- uses: replayed_rows as conformed_rows, converted_rows
SELECT ad_id, platform, timestamp_utc, impressions, clicks, spend_usd AS spend, 'USD' AS currency, pipeline_status,
    ad_lifecycle_status, video_views, device_type, 'released' AS outcome, corrections
FROM converted_rows
UNION ALL
SELECT * EXCLUDE (corrections, reason), 'held_' || reason, corrections FROM conformed_rows WHERE reason IS NOT NULL
