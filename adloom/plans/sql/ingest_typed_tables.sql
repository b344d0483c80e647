-- uses: upload_cells
WITH typed AS (
    SELECT table_name, column_name, value, trimmed,
        CASE
            WHEN column_name IN ('ad_id', 'meta_ad_id', 'promoted_tweet_id', 'creative', 'pin_id', 'spot_id')
                THEN 'string'
            WHEN count(value) OVER same = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(trimmed, '[+-]?\d+') AND try_cast(trimmed AS BIGINT) IS NOT NULL) OVER same
                THEN 'bigint'
            WHEN bool_and(is_number) OVER same THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) OVER same THEN 'boolean'
            ELSE 'string'
        END AS data_type
    FROM (SELECT DISTINCT table_name, unnest(header) AS column_name FROM upload_files WHERE loadable)
    LEFT JOIN (FROM upload_cells WHERE value IS NOT NULL) USING (table_name, column_name)
    WINDOW same AS (PARTITION BY table_name, column_name)
), sized AS (
    SELECT *,
        CASE data_type
            WHEN 'string' THEN length(value)
            WHEN 'boolean' THEN (lower(value) = 'true')::INT
            ELSE try_cast(trimmed AS DOUBLE)
        END AS size
    FROM typed
)
SELECT table_name, column_name, data_type, row_count, count(size) AS value_count, min(size) AS smallest,
    max(size) AS largest, sum(size) AS total
FROM sized
JOIN (SELECT table_name, sum(row_count)::BIGINT AS row_count FROM upload_files WHERE loadable GROUP BY ALL)
    USING (table_name)
GROUP BY ALL
