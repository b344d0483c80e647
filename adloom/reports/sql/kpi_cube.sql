-- uses: dollar_facts
SELECT *, clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
    1000 * spend / nullif(impressions, 0) AS cpm
FROM (
    SELECT grouping(platform, device_type, ad_lifecycle_status)::INT AS rolled_up, platform, device_type,
        ad_lifecycle_status, count(*) AS facts, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
        sum(spend)::DECIMAL(28, 6) AS spend
    FROM dollar_facts
    WHERE impressions IS NOT NULL AND clicks IS NOT NULL
    GROUP BY CUBE (platform, device_type, ad_lifecycle_status)
    HAVING count(*) > 0
)
