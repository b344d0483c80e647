-- uses: upload_cells
WITH RECURSIVE records AS (
    SELECT DISTINCT file_path, table_name, list((column_name, value) ORDER BY column_name) AS record
    FROM upload_cells
    WHERE value IS NOT NULL
    GROUP BY file_path, table_name, record_no
),
links AS (
    SELECT one.file_path, other.file_path AS other_path, record
    FROM records AS one JOIN records AS other USING (table_name, record)
    WHERE one.file_path <> other.file_path
),
reached(file_path, other_path) AS (
    SELECT file_path, file_path FROM upload_files WHERE loadable
    UNION
    SELECT reached.file_path, links.other_path FROM reached JOIN links ON links.file_path = reached.other_path
)
SELECT file_path, min(other_path) AS group_path, count(*) AS group_files,
    coalesce(any_value(shared), 0) AS shared_records
FROM reached LEFT JOIN (SELECT file_path, count(DISTINCT record) AS shared FROM links GROUP BY ALL) USING (file_path)
GROUP BY file_path
