-- The quarantined rows with their corrections applied, still in their own currency.
-- uses: zoned_rows
WITH readable AS (
    SELECT *, upper(trim(new_status, (FROM white_space))) AS code,
        regexp_extract(
            trim(new_time, (FROM white_space)),
            '^(\d{4}(?:-\d\d-|/\d\d/)\d\d)[ T](\d\d:\d\d(?::\d\d)?)(Z|[+-]\d\d:\d\d)?$',
            ['day', 'clock', 'shift']
        ) AS parts
    FROM feed_corrections
), named AS (
    SELECT platform, ad_id, reported_time, impressions,
        if(platform IN ('pinterest', 'youtube'), reported_hour, 0) AS named_hour, count(*) AS corrections,
        last(code ORDER BY received_at, correction_id) FILTER (code IS NOT NULL) AS code,
        last(instant ORDER BY received_at, correction_id) FILTER (instant IS NOT NULL) AS instant
    FROM (
        SELECT *,
            try_strptime(replace(parts.day, '/', '-') || ' ' || parts.clock, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
            - to_minutes(
                if(length(parts.shift) = 6, parts.shift[1:3]::INT * 60 + (parts.shift[1] || parts.shift[5:6])::INT, 0)
            ) AS instant
        FROM readable
    )
    GROUP BY 1, 2, 3, 4, 5
), corrected AS (
    SELECT coalesce(held.ad_id, 'UNKNOWN') AS ad_id, held.platform, coalesce(instant, timestamp_utc) AS timestamp_utc,
        coalesce(held.impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
        try_cast(coalesce(spend, 0) AS DECIMAL(18, 6)) AS spend, currency_code AS currency,
        CASE
            WHEN code IN ('VAL', 'VALID') THEN 'VALIDATED'
            WHEN code = 'PUB' THEN 'PUBLISHED'
            WHEN code IN ('RCV', 'RECV') THEN 'RECEIVED'
            WHEN code = 'ENR' THEN 'ENRICHED'
            WHEN code IN ('QRN', 'QUAR') THEN 'QUARANTINED'
            ELSE coalesce(code, full_status)
        END AS pipeline_status,
        lifecycle AS ad_lifecycle_status, coalesce(video_views, 0) AS video_views, canonical_device AS device_type,
        coalesce(corrections, 0) AS corrections
    FROM zoned_rows AS held
    LEFT JOIN named
        ON held.platform = named.platform AND held.ad_id IS NOT DISTINCT FROM named.ad_id
        AND time_text IS NOT DISTINCT FROM reported_time AND added_hours IS NOT DISTINCT FROM named_hour
        AND held.impressions IS NOT DISTINCT FROM named.impressions
    WHERE reason IS NOT NULL
)
SELECT *,
    CASE WHEN pipeline_status IN ('QUARANTINED', 'ERROR') THEN 'status' WHEN timestamp_utc IS NULL THEN 'time' END
        AS reason
FROM corrected
