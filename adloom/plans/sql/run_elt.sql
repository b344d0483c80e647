-- uses: uploaded_feed_roles as feed_roles, transform_feeds_sql
SELECT transform_feeds_sql.*, if(time_id IS NULL, dayofweek(timestamp_utc), day_of_week)::INT AS day_of_week
FROM transform_feeds_sql LEFT JOIN stored_dim_time USING (timestamp_utc)
