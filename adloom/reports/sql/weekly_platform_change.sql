-- uses: dollar_facts
WITH weekly AS (
    SELECT platform, ad_id, date_trunc('week', timestamp_utc)::DATE AS week_start, sum(spend) AS amount
    FROM dollar_facts
    GROUP BY ALL
)
SELECT platform, week_start, sum(amount)::DECIMAL(28, 6) AS spend,
    coalesce(sum(earlier), 0)::DECIMAL(28, 6) AS previous_spend,
    count(*) - count(earlier) AS started_ads,
    coalesce(sum(amount) FILTER (earlier IS NULL), 0)::DECIMAL(28, 6) AS started_spend,
    count(*) - count(amount) AS stopped_ads,
    coalesce(sum(earlier) FILTER (amount IS NULL), 0)::DECIMAL(28, 6) AS stopped_spend,
    coalesce(sum(amount - earlier), 0)::DECIMAL(28, 6) AS continued_change
FROM weekly
FULL JOIN (SELECT platform, ad_id, week_start + 7 AS week_start, amount AS earlier FROM weekly)
    USING (platform, ad_id, week_start)
GROUP BY ALL
HAVING count(amount) > 0
