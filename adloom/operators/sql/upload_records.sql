-- Every record of every CSV upload as a list of fields. Record 0 is the header.
WITH split AS (
    SELECT file_path,
        [
            regexp_replace(line, '\r?\n$', '')
            FOR line IN regexp_extract_all(
                regexp_replace(content, '^\x{FEFF}', '') || chr(10),
                '("([^"]|"")*")?[^,\n]*(,("([^"]|"")*")?[^,\n]*)*\n'
            )
            IF NOT regexp_full_match(line, '\r?\n')
        ] AS lines
    FROM csv_files
    WHERE file_path LIKE '%.csv'
)
SELECT file_path, record_no,
    [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',(("([^"]|"")*")?[^,]*)', 1)
    ] AS fields
FROM (SELECT file_path, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM split)
