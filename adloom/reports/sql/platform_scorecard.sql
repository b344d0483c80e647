-- uses: facts
SELECT *, (row_number() OVER (ORDER BY total_spend_usd DESC NULLS FIRST, platform_name))::INT AS position
FROM (
    SELECT platform AS platform_name, count(*) AS total_ads, sum(impressions)::BIGINT AS total_impressions,
        sum(video_views)::BIGINT AS total_video_views, sum(facts.spend)::DECIMAL(28, 6) AS spend,
        round(sum(facts.spend), 2)::DECIMAL(28, 2) AS total_spend_usd
    FROM facts
    GROUP BY platform
)
