-- uses: upload_rows
WITH roles(platform, ad, clicks_in, spend_in, views_in, unit) AS (
    VALUES
        ('meta', 'meta_ad_id', 'clicks_all', 'spend', 'video_view_2s', 1.0),
        ('tiktok', 'ad_id', 'clicks', 'cost', 'views_2s', 1.0),
        ('x', 'promoted_tweet_id', 'clicks', 'billed_charge_local_micro', NULL, 0.000001),
        ('linkedin', 'creative', 'clicks', 'spend_local', 'video_views', 1.0),
        ('snapchat', 'ad_id', 'swipes', 'spend', 'video_views', 1.0),
        ('pinterest', 'pin_id', 'clicks', 'spend', NULL, 1.0),
        ('youtube', 'ad_id', 'clicks', 'cost_micros', 'views', 0.000001)
)
SELECT file_path, record_no, platform, texts[ad] AS ad_id, texts['ad_name'] AS ad_name,
    coalesce(trunc(numbers['impressions']), 0)::BIGINT AS impressions,
    coalesce(trunc(numbers[clicks_in]), 0)::BIGINT AS clicks,
    coalesce(numbers[spend_in] * unit, 0)::DECIMAL(18, 6) AS spend,
    coalesce(trunc(numbers[views_in]), 0)::BIGINT AS video_views,
    len([
        metric FOR metric IN ['impressions', clicks_in, spend_in, views_in]
        IF texts[metric] IS NOT NULL AND numbers[metric] IS NULL
    ])::INT AS bad_numbers
FROM upload_rows JOIN roles ON table_name = 'raw_' || platform || '_ads_hourly'
