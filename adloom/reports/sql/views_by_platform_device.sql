-- uses: facts
SELECT platform, device_type, sum(video_views)::BIGINT AS total_views,
    (row_number() OVER (ORDER BY platform, total_views DESC NULLS FIRST, device_type NULLS LAST))::INT AS position
FROM facts
GROUP BY platform, device_type
