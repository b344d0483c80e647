-- uses: conformed_rows, fx_rates_prepare
WITH gaps AS (
    SELECT currency, rate_time + INTERVAL 1 HOUR AS gap_start,
        lead(rate_time) OVER (PARTITION BY currency ORDER BY rate_time) AS gap_end
    FROM fx_rates_prepare
    WHERE usable AND currency <> 'USD'
    QUALIFY gap_end > gap_start
)
SELECT gaps.*, date_sub('hour', gap_start, gap_end) AS hours, count(ad_id) AS affected_rows,
    coalesce(sum(spend), 0)::DECIMAL(28, 6) AS local_spend
FROM gaps
LEFT JOIN (FROM conformed_rows WHERE reason IS NULL) AS ads
    ON ads.currency = gaps.currency AND timestamp_utc >= gap_start AND timestamp_utc < gap_end
GROUP BY ALL
