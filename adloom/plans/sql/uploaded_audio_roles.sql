-- The uploads of the audio source with their columns named by role.
-- uses: white_space, upload_rows
SELECT 'audio' AS platform, texts['spot_id'] AS ad_id, texts['slot_date'] AS time_text, true AS is_date,
    if(numbers['slot_hour'] % 1 = 0, numbers['slot_hour'], NULL)::INT AS added_hours,
    trim(texts['station_tz'], (FROM white_space)) AS zone_name, trunc(numbers['plays'])::BIGINT AS impressions,
    trunc(numbers['taps'])::BIGINT AS clicks, numbers['charge_micros'] * 0.000001 AS spend, texts['ccy'] AS currency,
    texts['spot_state'] AS lifecycle, texts['load_state'] AS status, NULL::BIGINT AS video_views,
    NULL::VARCHAR AS device
FROM upload_rows
WHERE table_name = 'raw_audio_ads_hourly'
