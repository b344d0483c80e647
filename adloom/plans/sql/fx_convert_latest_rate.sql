-- uses: white_space, fx_rates_prepare
SELECT ad_id, platform, timestamp_utc, code AS currency, spend, rate_time, rate,
    try_cast(
        (sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)))::DECIMAL(30, 0) * 0.000001 AS DECIMAL(18, 6)
    ) AS spend_usd
FROM (
    SELECT *, upper(trim(currency, (FROM white_space))) AS code,
        (spend::DECIMAL(38, 6) * 100000000000000)::HUGEINT AS dividend
    FROM staged_ads
) AS ads
ASOF LEFT JOIN (
    SELECT *, (rate::DECIMAL(38, 8) * 100000000)::HUGEINT AS divisor FROM fx_rates_prepare WHERE rate > 0
) AS rates ON code = rates.currency AND timestamp_utc >= rate_time
WHERE code <> 'USD'
