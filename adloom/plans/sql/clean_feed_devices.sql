-- uses: white_space
SELECT platform, ad_id, ad_name, impressions,
    CASE
        WHEN spelling IN ('mobile', 'moblie', 'mobil', 'phone', 'ph0ne') THEN 'mobile'
        WHEN spelling IN ('desktop', 'deskotp') THEN 'desktop'
        WHEN spelling IN ('tablet', 'tv') THEN spelling
        ELSE 'unknown'
    END AS device_type
FROM (
    SELECT *, lower(trim(device, (FROM white_space))) AS spelling
    FROM (
        SELECT 'meta' AS platform, meta_ad_id AS ad_id, ad_name, impressions,
            device_platform AS device FROM raw_meta_ads_hourly
        UNION ALL SELECT 'tiktok', ad_id, ad_name, impressions, device_type FROM raw_tiktok_ads_hourly
        UNION ALL SELECT 'youtube', ad_id, ad_name, impressions, device_category FROM raw_youtube_ads_hourly
    )
)
