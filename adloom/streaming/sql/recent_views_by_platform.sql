-- uses: recent_events
SELECT source_platform AS platform, sum(video_views)::BIGINT AS video_views
FROM recent_events
WHERE source_platform IS NOT NULL
GROUP BY source_platform
