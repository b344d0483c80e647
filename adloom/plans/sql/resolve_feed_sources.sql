-- uses: upload_files
WITH available AS (
    SELECT folder, table_name, sum(row_count)::BIGINT AS row_count FROM upload_files WHERE loadable GROUP BY ALL
),
wanted AS (
    SELECT DISTINCT folder, unnest(['meta', 'tiktok', 'x', 'linkedin', 'snapchat', 'pinterest', 'youtube']) AS platform
    FROM upload_files
)
SELECT wanted.folder, platform, coalesce(clean.table_name, raw.table_name) AS source_table,
    coalesce(clean.row_count, raw.row_count, 0) AS row_count
FROM wanted
LEFT JOIN available AS raw ON raw.folder = wanted.folder AND raw.table_name = 'raw_' || platform || '_ads_hourly'
LEFT JOIN available AS clean
    ON clean.folder = wanted.folder AND clean.table_name = 'clean_' || platform || '_ads_hourly'
    AND platform IN ('meta', 'tiktok', 'youtube')
