-- One row per record and header column of the loadable uploads, with the value as text and as a number.
-- uses: white_space, upload_files
SELECT *,
    CASE
        WHEN field NOT IN (
            '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN field
    END AS value,
    regexp_full_match(trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
    CASE WHEN is_number THEN try_cast(trimmed AS DECIMAL(32, 12)) END AS number
FROM (
    SELECT *, trim(field, (FROM white_space)) AS trimmed
    FROM (
        SELECT file_path, table_name, record_no, unnest(header) AS column_name, unnest(fields) AS field
        FROM upload_files JOIN upload_records USING (file_path)
        WHERE loadable AND record_no > 0
    )
)
