-- uses: upload_cells
SELECT file_path, position::INT AS position, column_name,
    CASE
        WHEN count(value) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(trimmed, '[+-]?\d+') AND try_cast(trimmed AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(is_number) THEN 'double'
        WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS value_count,
    row_count - count(value) AS missing_count
FROM (
    SELECT file_path, row_count, generate_subscripts(header, 1) AS position, unnest(header) AS column_name
    FROM upload_files
    WHERE loadable
)
LEFT JOIN (FROM upload_cells WHERE value IS NOT NULL) USING (file_path, column_name)
GROUP BY file_path, position, column_name, row_count
