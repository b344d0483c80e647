SELECT table_name, coalesce(ordinal_position, 0)::INT AS position, column_name,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
    column_name IS NOT NULL AS found
FROM (
    SELECT 'raw_' || unnest(['meta', 'tiktok', 'x', 'linkedin', 'snapchat', 'pinterest', 'youtube', 'absent'])
        || '_ads_hourly' AS table_name
    UNION ALL
    SELECT unnest(['raw_fx_rates_hourly', 'staged_ads'])
)
LEFT JOIN information_schema.columns USING (table_name)
