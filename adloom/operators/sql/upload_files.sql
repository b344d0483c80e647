-- Every upload with its names and header, whether it is loadable, and its number of records.
-- uses: upload_records
SELECT file_path, landed_at, header, row_count,
    regexp_extract(file_path, '^(.*)/', 1) AS folder,
    regexp_extract(file_path, '[^/]*$') AS file_name,
    CASE WHEN file_name LIKE '%.csv' THEN lower(file_name[:-5]) END AS table_name,
    coalesce(
        widest = len(list_distinct(header))
        AND regexp_full_match(
            regexp_replace(content, '^\x{FEFF}', '') || chr(10), '(("([^"]|"")*")?([^",\n][^,\n]*)?[,\n])*'
        ),
        false
    ) AS loadable
FROM csv_files
LEFT JOIN (
    SELECT file_path, arg_min(fields, record_no) AS header, max(len(fields)) AS widest, count(*) - 1 AS row_count
    FROM upload_records
    GROUP BY file_path
) USING (file_path)
