-- The price per click is raised again and again to share out what the caps cut off.
-- uses: dollar_facts
WITH RECURSIVE ads AS (
    SELECT platform, ad_id, sum(spend)::DECIMAL(28, 6) AS spend, sum(clicks)::BIGINT AS clicks
    FROM dollar_facts
    WHERE clicks IS NOT NULL
    GROUP BY ALL
    HAVING sum(spend) > 0 AND sum(clicks) > 0
),
prices(platform, price) AS (
    SELECT DISTINCT platform, 0::DOUBLE FROM ads
    UNION ALL
    SELECT platform,
        sum(if(2 * spend <= price * clicks, -spend, spend)) / sum(if(2 * spend <= price * clicks, 0, clicks)) AS raised
    FROM ads JOIN prices USING (platform)
    GROUP BY platform, price
    HAVING raised > price
)
SELECT ads.*, least(2 * spend::DOUBLE, price * clicks) AS new_budget
FROM ads JOIN (SELECT platform, max(price) AS price FROM prices GROUP BY platform) USING (platform)
