-- The exchange quotes that have a currency and a readable stamp, with its clock time and its UTC time.
-- uses: white_space
SELECT quote_currency, rate, upper(trim(quote_currency, (FROM white_space))) AS currency,
    try_strptime(
        replace(parts.day, '/', '-') || ' ' || parts.clock, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']
    ) AS clock_time,
    clock_time - to_minutes(
        if(length(parts.shift) = 6, parts.shift[1:3]::INT * 60 + (parts.shift[1] || parts.shift[5:6])::INT, 0)
    ) AS rate_time
FROM (
    SELECT *,
        regexp_extract(
            trim(fx_hour_utc, (FROM white_space)),
            '^(\d{4}(?:-\d\d-|/\d\d/)\d\d)[ T](\d\d:\d\d(?::\d\d)?)(Z|[+-]\d\d:\d\d)?$',
            ['day', 'clock', 'shift']
        ) AS parts
    FROM raw_fx_rates_hourly
)
WHERE quote_currency IS NOT NULL AND clock_time IS NOT NULL
