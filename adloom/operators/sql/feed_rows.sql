-- Feed rows with their clock time, their own offset in minutes, their cleaned labels and a quarantine reason.
-- uses: white_space, feed_roles
SELECT *,
    if(
        is_date,
        try_strptime(replace(whole_date, '/', '-'), '%Y-%m-%d') + to_hours(added_hours),
        try_strptime(replace(parts.day, '/', '-') || ' ' || parts.clock, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
    ) AS clock_time,
    CASE
        WHEN parts.shift = 'Z' THEN 0
        WHEN parts.shift <> '' THEN parts.shift[1:3]::INT * 60 + (parts.shift[1] || parts.shift[5:6])::INT
    END AS own_offset,
    CASE
        WHEN status_code IN ('VAL', 'VALID') THEN 'VALIDATED'
        WHEN status_code = 'PUB' THEN 'PUBLISHED'
        WHEN status_code IN ('RCV', 'RECV') THEN 'RECEIVED'
        WHEN status_code = 'ENR' THEN 'ENRICHED'
        WHEN status_code IN ('QRN', 'QUAR') THEN 'QUARANTINED'
        ELSE status_code
    END AS full_status,
    CASE
        WHEN spelling IN ('mobile', 'moblie', 'mobil', 'phone', 'ph0ne') THEN 'mobile'
        WHEN spelling IN ('desktop', 'deskotp') THEN 'desktop'
        WHEN spelling IN ('tablet', 'tv') THEN spelling
        ELSE 'unknown'
    END AS canonical_device,
    CASE WHEN full_status IN ('QUARANTINED', 'ERROR') THEN 'status' WHEN clock_time IS NULL THEN 'time' END AS reason
FROM (
    SELECT *,
        regexp_extract(trim(time_text, (FROM white_space)), '^\d{4}(-\d\d-|/\d\d/)\d\d$') AS whole_date,
        regexp_extract(
            trim(time_text, (FROM white_space)),
            '^(\d{4}(?:-\d\d-|/\d\d/)\d\d)[ T](\d\d:\d\d(?::\d\d)?)(Z|[+-]\d\d:\d\d)?$',
            ['day', 'clock', 'shift']
        ) AS parts,
        upper(trim(status, (FROM white_space))) AS status_code,
        upper(trim(currency, (FROM white_space))) AS currency_code,
        lower(trim(device, (FROM white_space))) AS spelling
    FROM feed_roles
)
