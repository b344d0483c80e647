-- uses: upload_cells
WITH wanted AS (
    SELECT DISTINCT folder, 'clean_' || unnest(['meta', 'tiktok', 'youtube']) || '_ads_hourly.csv' AS file_name
    FROM upload_files
),
bad AS (
    SELECT file_path, count(*) AS found, count(DISTINCT coalesce(value, '')) AS kinds
    FROM upload_cells
    WHERE column_name = 'device_type' AND coalesce(value, '') NOT IN ('mobile', 'desktop', 'tablet', 'tv', 'unknown')
    GROUP BY file_path
)
SELECT folder, file_name,
    CASE
        WHEN file_path IS NULL THEN 'absent'
        WHEN NOT loadable THEN 'broken'
        WHEN NOT list_contains(header, 'device_type') THEN 'no_column'
        WHEN found > 0 THEN 'bad_values'
        ELSE 'passed'
    END AS outcome,
    if(outcome = 'passed', 0, found) AS bad_rows,
    if(outcome = 'passed', 0, kinds) AS bad_kinds
FROM wanted LEFT JOIN upload_files USING (folder, file_name) LEFT JOIN bad USING (file_path)
