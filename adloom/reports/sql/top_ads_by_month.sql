-- uses: dollar_facts
WITH ranked AS (
    SELECT platform, month,
        (row_number() OVER (PARTITION BY platform, month ORDER BY spend DESC, ad_id))::INT AS position,
        ad_id, spend, spend / nullif(sum(spend) OVER (PARTITION BY platform, month), 0) AS share
    FROM (
        SELECT platform, ad_id, date_trunc('month', timestamp_utc)::DATE AS month, sum(spend)::DECIMAL(28, 6) AS spend
        FROM dollar_facts
        GROUP BY ALL
    )
)
SELECT ranked.*, earlier.position AS previous_position
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.platform = ranked.platform AND earlier.ad_id = ranked.ad_id
    AND earlier.month + INTERVAL 1 MONTH = ranked.month
WHERE ranked.position <= 10
