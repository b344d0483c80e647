SELECT rule, violations, checked
FROM (
    UNPIVOT (
        SELECT count(*) AS checked,
            count(*) FILTER (ad_id IS NULL) AS ad_id_null,
            count(*) FILTER (timestamp_utc IS NULL) AS timestamp_null,
            count(*) FILTER (length(ad_id) > 255) AS ad_id_length,
            count(*) FILTER (length(currency) > 10) AS currency_length,
            count(*) FILTER (length(platform) > 50) AS platform_length,
            count(*) FILTER (length(pipeline_status) > 50) AS status_length,
            count(*) FILTER (length(ad_lifecycle_status) > 50) AS lifecycle_length,
            count(*) FILTER (length(device_type) > 50) AS device_length,
            count(*) FILTER (
                list_bool_or([n NOT BETWEEN -2147483648 AND 2147483647 FOR n IN [impressions, clicks, video_views]])
            ) AS count_range,
            count(*) FILTER (timestamp_utc NOT IN (SELECT timestamp_utc FROM stored_dim_time)) AS time_reference
        FROM staged_ads
        UNION ALL BY NAME
        SELECT count(*) AS checked, count(time_id) - count(DISTINCT time_id) AS time_id_unique,
            count(timestamp_utc) - count(DISTINCT timestamp_utc) AS timestamp_unique
        FROM stored_dim_time
    ) ON COLUMNS(* EXCLUDE (checked)) INTO NAME rule VALUE violations
)
