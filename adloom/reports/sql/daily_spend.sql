-- uses: dollar_facts
SELECT platform, ad_id, timestamp_utc::DATE AS day, count(*) AS facts, sum(spend)::DECIMAL(28, 6) AS spend
FROM dollar_facts
GROUP BY ALL
