-- uses: zoned_rows
SELECT platform, zone_text, outcome, count(*) AS row_count,
    min(date_sub('minute', timestamp_utc, clock_time))::INT AS min_offset,
    max(date_sub('minute', timestamp_utc, clock_time))::INT AS max_offset
FROM zoned_rows
WHERE platform IN ('meta', 'pinterest', 'youtube')
GROUP BY ALL
