WITH missing(spelling) AS (
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ])
)
SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN (FROM missing) THEN COLUMNS(*) END FROM staged_ads
