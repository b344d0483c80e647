WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), written AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), ahead AS (
    SELECT doc_id, list(number) OVER down AS numbers, list(content) OVER down AS contents
    FROM written WHERE content <> ''
    WINDOW down AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, numbers[1] AS first_line, numbers[n_lines] AS last_line, contents[1:n_lines] AS run
    FROM ahead, (VALUES (1), (2), (3)) AS lengths(n_lines) WHERE n_lines <= len(numbers)
), later AS (
    SELECT * FROM runs
    WHERE len(run) = 3 OR len(regexp_extract_all(array_to_string(run, ' '), '[^\x20\x09-\x0D]+')) >= 5
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS is_removed FROM later
), remaining AS (
    SELECT doc_id, count(is_removed) AS removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, remaining.text, coalesce(removed_lines, 0) AS removed_lines
FROM documents LEFT JOIN remaining USING (doc_id)
