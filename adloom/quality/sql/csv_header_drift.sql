-- uses: upload_files
WITH feeds AS (
    SELECT table_name, list(column_name ORDER BY ordinal_position) AS expected
    FROM information_schema.columns
    WHERE regexp_full_match(table_name, 'raw_(meta|tiktok|x|linkedin|snapchat|pinterest|youtube)_ads_hourly')
    GROUP BY table_name
)
SELECT file_path, table_name,
    coalesce(array_to_string(list_sort([name FOR name IN expected IF name NOT IN header]), ','), '') AS absent_columns,
    coalesce(array_to_string(list_sort([name FOR name IN header IF name NOT IN expected]), ','), '') AS extra_columns,
    [name FOR name IN expected IF name IN header] <> [name FOR name IN header IF name IN expected] AS reordered,
    header = expected AS matches
FROM upload_files JOIN feeds USING (table_name)
WHERE loadable
