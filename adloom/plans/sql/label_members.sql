-- The label dimensions after the two loads, without the surrogate keys.
SELECT dimension, member, min(if(timestamp_utc < '2024-02-01', 1, 2)) AS first_load
FROM (
    UNPIVOT (SELECT timestamp_utc, platform, device_type AS device, ad_lifecycle_status AS status FROM staged_ads)
    ON platform, device, status INTO NAME dimension VALUE member
)
GROUP BY ALL
UNION ALL
SELECT 'account', 'UNKNOWN', 1
