-- uses: converted_rows
SELECT platform, currency, fx_status, count(*) AS row_count, sum(spend)::DECIMAL(28, 6) AS local_spend,
    sum(spend_usd)::DECIMAL(28, 6) AS reported_spend
FROM converted_rows
GROUP BY ALL
