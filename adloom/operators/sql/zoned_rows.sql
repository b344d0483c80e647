-- Feed rows with their UTC time. A clock time is tried with its zone's offsets of two days before and after.
-- uses: feed_rows
WITH zones AS (
    SELECT DISTINCT name AS zone_id
    FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (
        length(name) <> 3
        OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET')
    )
),
tried AS (
    SELECT *,
        [
            clock_time - (timezone(zone_id, timezone('UTC', probe)) - probe)
            FOR probe IN [clock_time - INTERVAL 2 DAY, clock_time + INTERVAL 2 DAY]
        ] AS guesses,
        CASE
            WHEN regexp_full_match(zone_name, '[+-]\d\d:\d\d')
            THEN zone_name[1:3]::INT * 60 + (zone_name[1] || zone_name[5:6])::INT
        END AS fixed_offset
    FROM feed_rows LEFT JOIN zones ON lower(zone_name) = lower(zone_id)
),
matched AS (
    SELECT *,
        list_distinct(
            [guess FOR guess IN guesses IF timezone(zone_id, timezone('UTC', guess)) = clock_time]
        ) AS instants
    FROM tried
)
SELECT *,
    CASE
        WHEN clock_time IS NULL THEN 'unreadable'
        WHEN own_offset IS NOT NULL THEN 'own_offset'
        WHEN coalesce(zone_name, '') = '' THEN 'no_zone'
        WHEN fixed_offset IS NOT NULL THEN 'converted'
        WHEN zone_id IS NULL THEN 'unknown_zone'
        ELSE ['skipped', 'converted', 'repeated'][len(instants) + 1]
    END AS outcome,
    coalesce(
        clock_time - to_minutes(coalesce(own_offset, fixed_offset)), if(len(instants) = 1, instants[1], clock_time)
    ) AS timestamp_utc
FROM matched
