-- uses: white_space, facts
SELECT platform, ad_id, last_seen, next_seen, date_sub('minute', last_seen, next_seen) AS gap_minutes
FROM (
    SELECT platform, ad_id, timestamp_utc AS last_seen,
        bool_or(upper(trim(ad_lifecycle_status, (FROM white_space))) = 'ACTIVE') AS was_active,
        lead(timestamp_utc) OVER (PARTITION BY platform, ad_id ORDER BY timestamp_utc) AS next_seen
    FROM facts
    GROUP BY platform, ad_id, timestamp_utc
)
WHERE was_active AND next_seen > last_seen + INTERVAL 24 HOUR
