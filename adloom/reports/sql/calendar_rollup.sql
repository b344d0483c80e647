-- uses: facts
SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
    year, month, day, count(*) AS facts, count(DISTINCT (platform, ad_id)) AS ads,
    coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(video_views), 0)::BIGINT AS video_views,
    coalesce(sum(spend) FILTER (currency = 'USD'), 0)::DECIMAL(28, 6) AS spend_usd
FROM (
    SELECT *, year(timestamp_utc)::INT AS year, month(timestamp_utc)::INT AS month, day(timestamp_utc)::INT AS day
    FROM facts
)
GROUP BY ROLLUP (year, month, day)
HAVING count(*) > 0
