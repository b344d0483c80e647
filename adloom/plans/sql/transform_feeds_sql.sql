-- uses: screened_rows, readable_quotes
WITH winners AS (
    SELECT quote_currency, date_trunc('hour', clock_time) AS quote_hour, rate
    FROM readable_quotes
    WHERE quote_currency <> 'USD'
    QUALIFY row_number() OVER (
        PARTITION BY quote_currency, quote_hour ORDER BY clock_time DESC, rate DESC NULLS LAST
    ) = 1
),
priced AS (
    SELECT *, quote_hour IS NOT NULL AND rate IS DISTINCT FROM 0 AS converts,
        (spend::DECIMAL(38, 6) * 100000000000000)::HUGEINT AS dividend,
        nullif((rate::DECIMAL(38, 8) * 100000000)::HUGEINT, 0) AS divisor,
        sign(dividend) * sign(divisor) * ((2 * abs(dividend) + abs(divisor)) // (2 * abs(divisor))) AS micros
    FROM screened_rows LEFT JOIN winners ON quote_currency = currency AND quote_hour = date_trunc('hour', clock_time)
    WHERE refusal IS NULL
)
SELECT ad_id, platform, clock_time AS timestamp_utc, impressions, clicks,
    if(
        converts, try_cast(micros::DECIMAL(30, 0) * 0.000001 AS DECIMAL(18, 6)), try_cast(spend AS DECIMAL(18, 6))
    ) AS spend,
    if(converts, 'USD', currency) AS currency,
    CASE
        WHEN upper(status) IN ('VAL', 'VALID') THEN 'VALIDATED'
        WHEN upper(status) = 'PUB' AND platform = 'meta' THEN 'PUBLISHED'
        ELSE upper(status)
    END AS pipeline_status,
    lifecycle AS ad_lifecycle_status,
    video_views,
    CASE
        WHEN lower(device) IN ('mobile', 'desktop') THEN lower(device)
        WHEN platform || ':' || lower(device) IN ('meta:moblie', 'tiktok:phone', 'tiktok:ph0ne', 'youtube:mobil')
            THEN 'mobile'
        WHEN platform || ':' || lower(device) = 'meta:deskotp' THEN 'desktop'
        WHEN platform || ':' || lower(device) IN ('tiktok:tablet', 'youtube:tablet', 'youtube:tv') THEN lower(device)
        ELSE 'unknown'
    END AS device_type
FROM priced
