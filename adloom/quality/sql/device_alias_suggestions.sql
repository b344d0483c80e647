-- DuckDB counts edits in bytes, so each code point beyond ASCII is first replaced by one byte.
-- uses: feed_rows
WITH candidates AS (
    SELECT spelling, count(*) AS row_count, count(DISTINCT platform) AS platforms,
        unnest(['mobile', 'moblie', 'mobil', 'phone', 'ph0ne', 'desktop', 'deskotp', 'tablet', 'tv']) AS nearest,
        unnest(['mobile', 'mobile', 'mobile', 'mobile', 'mobile', 'desktop', 'desktop', 'tablet', 'tv']) AS device
    FROM feed_rows
    WHERE canonical_device = 'unknown' AND spelling NOT IN ('', 'unknown')
    GROUP BY spelling
)
SELECT spelling, row_count, platforms, nearest,
    levenshtein(regexp_replace(spelling, '[^[:ascii:]]', '?', 'g'), nearest)::INT AS distance,
    if(distance <= 2 AND distance < length(nearest), device, NULL) AS suggested_device
FROM candidates
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, nearest) = 1
