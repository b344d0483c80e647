-- uses: facts
WITH grid AS (
    SELECT platform, (cell // 24)::INT AS day_of_week, (cell % 24)::INT AS hour
    FROM (SELECT platform, unnest(range(168)) AS cell FROM facts GROUP BY platform)
)
SELECT platform, day_of_week, hour,
    coalesce(sum(clicks) FILTER (device_type = 'mobile'), 0)::BIGINT AS mobile,
    coalesce(sum(clicks) FILTER (device_type = 'desktop'), 0)::BIGINT AS desktop,
    coalesce(sum(clicks) FILTER (device_type = 'tablet'), 0)::BIGINT AS tablet,
    coalesce(sum(clicks) FILTER (device_type = 'tv'), 0)::BIGINT AS tv,
    coalesce(sum(clicks), 0)::BIGINT - mobile - desktop - tablet - tv AS other,
    coalesce(sum(clicks), 0) / nullif(sum(sum(clicks)) OVER (PARTITION BY platform), 0) AS share
FROM grid
LEFT JOIN (SELECT *, isodow(timestamp_utc) - 1 AS day_of_week, hour(timestamp_utc) AS hour FROM facts)
    USING (platform, day_of_week, hour)
GROUP BY platform, day_of_week, hour
