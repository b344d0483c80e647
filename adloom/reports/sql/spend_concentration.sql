-- uses: dollar_facts
SELECT platform, ad_id, position, spend, running_spend, running_spend / overall AS running_share,
    CASE
        WHEN running_spend - spend < 0.8 * overall THEN 'A'
        WHEN running_spend - spend < 0.95 * overall THEN 'B'
        ELSE 'C'
    END AS tier
FROM (
    SELECT *, row_number() OVER ranking AS position, (sum(spend) OVER ranking)::DECIMAL(28, 6) AS running_spend,
        sum(spend) OVER () AS overall
    FROM (SELECT platform, ad_id, sum(spend)::DECIMAL(28, 6) AS spend FROM dollar_facts GROUP BY ALL)
    WHERE spend > 0
    WINDOW ranking AS (ORDER BY spend DESC, platform, ad_id)
)
