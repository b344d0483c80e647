-- The time dimension after merging in the staging table, without the surrogate keys.
SELECT * EXCLUDE (time_id), false AS is_new FROM stored_dim_time
UNION ALL
SELECT DISTINCT timestamp_utc, year(timestamp_utc), month(timestamp_utc), day(timestamp_utc), hour(timestamp_utc),
    dayofweek(timestamp_utc), true
FROM staged_ads ANTI JOIN stored_dim_time USING (timestamp_utc)
WHERE timestamp_utc IS NOT NULL
