-- uses: upload_cells
SELECT file_path, coalesce(record_no, 0)::INT AS record_no, position::INT AS position, column_name, value,
    false AS broken
FROM (
    SELECT file_path, generate_subscripts(header, 1) AS position, unnest(header) AS column_name
    FROM upload_files
    WHERE loadable
)
LEFT JOIN (FROM upload_cells WHERE record_no <= 5) USING (file_path, column_name)
UNION ALL
SELECT file_path, 0, 0, NULL, NULL, true FROM upload_files WHERE table_name IS NOT NULL AND NOT loadable
