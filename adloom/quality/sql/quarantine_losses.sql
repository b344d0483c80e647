-- uses: conformed_rows
SELECT platform, timestamp_utc::DATE AS day, count(*) AS quarantined_rows, count(is_covered) AS covered_rows,
    coalesce(sum(impressions) FILTER (is_covered IS NULL), 0)::BIGINT AS lost_impressions,
    coalesce(sum(clicks) FILTER (is_covered IS NULL), 0)::BIGINT AS lost_clicks,
    coalesce(sum(video_views) FILTER (is_covered IS NULL), 0)::BIGINT AS lost_video_views
FROM conformed_rows
LEFT JOIN (
    SELECT DISTINCT platform, ad_id, timestamp_utc, device_type, true AS is_covered
    FROM conformed_rows
    WHERE reason IS NULL
) USING (platform, ad_id, timestamp_utc, device_type)
WHERE reason IS NOT NULL
GROUP BY ALL
