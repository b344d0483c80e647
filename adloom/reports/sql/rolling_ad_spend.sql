-- uses: daily_spend
SELECT platform, ad_id, day, coalesce(facts, 0) AS facts, coalesce(spend, 0) AS spend,
    coalesce(sum(daily_spend.spend) OVER seven_days, 0)::DECIMAL(28, 6) AS spend_7d,
    (sum(daily_spend.spend) OVER (PARTITION BY platform, ad_id ORDER BY day))::DECIMAL(28, 6) AS spend_to_date,
    (count(daily_spend.facts) OVER seven_days)::INT AS active_days_7d
FROM (
    SELECT platform, ad_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily_spend
    GROUP BY platform, ad_id
)
LEFT JOIN daily_spend USING (platform, ad_id, day)
WINDOW seven_days AS (PARTITION BY platform, ad_id ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
