-- The seven feeds with their columns named by role.
-- uses: white_space
SELECT 'meta' AS platform, meta_ad_id AS ad_id, hour_start_local AS time_text, false AS is_date, 0 AS added_hours,
    account_timezone AS zone_text, if(account_timezone = 'Asai/Manila', 'Asia/Manila', account_timezone) AS zone_name,
    impressions, clicks_all AS clicks, spend, currency, delivery_status AS lifecycle, pipeline_status AS status,
    video_view_2s AS video_views, device_platform AS device
FROM raw_meta_ads_hourly
UNION ALL
SELECT 'tiktok', ad_id, stat_time_hour, false, 0, NULL, NULL,
    impressions, clicks, cost, currency_code, ad_status, pipe_state, views_2s, device_type
FROM raw_tiktok_ads_hourly
UNION ALL
SELECT 'x', promoted_tweet_id, hourly_timestamp_utc, false, 0, NULL, NULL,
    impressions, clicks, billed_charge_local_micro * 0.000001, currency_code, entity_status, pipe_status, NULL, NULL
FROM raw_x_ads_hourly
UNION ALL
SELECT 'linkedin', creative, timerange_start_utc, false, 0, NULL, NULL,
    impressions, clicks, spend_local, currency_code, lifecycle_status, pipeline_status, video_views, NULL
FROM raw_linkedin_ads_hourly
UNION ALL
SELECT 'snapchat', ad_id, start_time_utc, false, 0, NULL, NULL,
    impressions, swipes, spend, currency_code, delivery_status, pipeline_status, video_views, NULL
FROM raw_snapchat_ads_hourly
UNION ALL
SELECT 'pinterest', pin_id, "date", true, "hour", timezone, timezone,
    impressions, clicks, spend, currency_code, ad_state, pipeline_status, NULL, NULL
FROM raw_pinterest_ads_hourly
UNION ALL
SELECT 'youtube', ad_id, segments_date, true, segments_hour, account_tz, trim(account_tz, (FROM white_space)),
    impressions, clicks, cost_micros * 0.000001, currency_code, primary_status, pipeline_status, "views",
    device_category
FROM raw_youtube_ads_hourly
