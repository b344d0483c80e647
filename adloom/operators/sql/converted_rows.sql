-- The accepted rows with their dollar spend. DuckDB divides decimals as doubles, so integers are divided instead.
-- uses: conformed_rows, fx_rates_prepare
SELECT ads.*,
    CASE WHEN ads.currency = 'USD' THEN 'usd' WHEN rate IS NULL THEN 'no_rate' ELSE 'converted' END AS fx_status,
    (spend::DECIMAL(38, 6) * 100000000000000)::HUGEINT AS dividend,
    (rate::DECIMAL(38, 8) * 100000000)::HUGEINT AS divisor,
    sign(dividend) * sign(divisor) * ((2 * abs(dividend) + abs(divisor)) // (2 * abs(divisor))) AS micros,
    if(fx_status = 'converted', try_cast(micros::DECIMAL(30, 0) * 0.000001 AS DECIMAL(18, 6)), spend) AS spend_usd
FROM conformed_rows AS ads
LEFT JOIN fx_rates_prepare AS rates
    ON usable AND rates.currency = ads.currency AND rate_time = date_trunc('hour', timestamp_utc)
WHERE reason IS NULL
