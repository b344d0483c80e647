-- uses: white_space, feed_records
WITH feed_columns AS (
    SELECT split_part(table_name, '_', 2) AS platform, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name LIKE 'raw_%_ads_hourly'
)
SELECT platform, column_name, count(record) AS row_count, count(record) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(is_text, count(*) FILTER (value <> trim(value, (FROM white_space))), NULL) AS padded_count,
    max(length(value)::INT) FILTER (is_text) AS max_length,
    min(if(is_text, NULL, value)::DECIMAL(28, 6)) AS min_value,
    max(if(is_text, NULL, value)::DECIMAL(28, 6)) AS max_value
FROM (SELECT *, record ->> column_name AS value FROM feed_columns LEFT JOIN feed_records USING (platform))
GROUP BY platform, column_name, is_text
