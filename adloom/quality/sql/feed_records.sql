-- Every feed row as JSON, with the columns that make up its slot.
SELECT 'meta' AS platform, to_json(feed) AS record, [meta_ad_id, hour_start_local, device_platform] AS slot
FROM raw_meta_ads_hourly AS feed
UNION ALL SELECT 'tiktok', to_json(feed), [ad_id, stat_time_hour, device_type] FROM raw_tiktok_ads_hourly AS feed
UNION ALL SELECT 'x', to_json(feed), [promoted_tweet_id, hourly_timestamp_utc] FROM raw_x_ads_hourly AS feed
UNION ALL SELECT 'linkedin', to_json(feed), [creative, timerange_start_utc] FROM raw_linkedin_ads_hourly AS feed
UNION ALL SELECT 'snapchat', to_json(feed), [ad_id, start_time_utc] FROM raw_snapchat_ads_hourly AS feed
UNION ALL SELECT 'pinterest', to_json(feed), [pin_id, "date", "hour"::VARCHAR] FROM raw_pinterest_ads_hourly AS feed
UNION ALL
SELECT 'youtube', to_json(feed), [ad_id, segments_date, segments_hour::VARCHAR, device_category]
FROM raw_youtube_ads_hourly AS feed
