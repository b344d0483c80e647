-- uses: upload_rows
SELECT file_path, texts['ad_id'] AS ad_id, texts['platform'] AS platform,
    trunc(numbers['impressions'])::BIGINT AS impressions,
    if(map_contains(texts, 'video_views'), trunc(numbers['video_views']), 0)::BIGINT AS video_views,
    NOT map_contains(texts, 'video_views') AS is_old
FROM upload_rows
WHERE table_name = 'unified_ads'
