-- The uploads of meta, tiktok and youtube with their columns named by role and counts rounded half to even.
-- uses: upload_rows
WITH roles(
    platform, ad, stamp, clicks_in, spend_in, unit, currency_in, lifecycle_in, status_in, views_in, device_in
) AS (
    VALUES
        ('meta', 'meta_ad_id', 'hour_start_local', 'clicks_all', 'spend', 1.0, 'currency', 'delivery_status',
            'pipeline_status', 'video_view_2s', 'device_platform'),
        ('tiktok', 'ad_id', 'stat_time_hour', 'clicks', 'cost', 1.0, 'currency_code', 'ad_status',
            'pipe_state', 'views_2s', 'device_type'),
        ('youtube', 'ad_id', 'segments_date', 'clicks', 'cost_micros', 0.000001, 'currency_code', 'primary_status',
            'pipeline_status', 'views', 'device_category')
)
SELECT platform, texts[ad] AS ad_id, texts[stamp] AS time_text, platform = 'youtube' AS is_date,
    if(numbers['segments_hour'] % 1 = 0, numbers['segments_hour'], NULL)::INT AS added_hours,
    round_even(numbers['impressions']::DOUBLE, 0)::BIGINT AS impressions,
    round_even(numbers[clicks_in]::DOUBLE, 0)::BIGINT AS clicks,
    round_even(numbers[views_in]::DOUBLE, 0)::BIGINT AS video_views,
    (numbers[spend_in] * unit)::DECIMAL(18, 6) AS spend, texts[currency_in] AS currency,
    texts[lifecycle_in] AS lifecycle, texts[status_in] AS status, texts[device_in] AS device
FROM upload_rows JOIN roles ON table_name = 'raw_' || platform || '_ads_hourly'
