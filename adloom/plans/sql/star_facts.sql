-- What the star holds after loading the staging table, without the surrogate keys.
SELECT 'UNKNOWN' AS source_account_id, staged_ads.*,
    if(time_id IS NULL, isodow(timestamp_utc) - 1, day_of_week)::INT AS day_of_week
FROM staged_ads LEFT JOIN stored_dim_time USING (timestamp_utc)
WHERE timestamp_utc IS NOT NULL
