-- The rows of the three feeds, each with the reason for which the SQL rules refuse it, if any.
-- uses: feed_rows
SELECT * EXCLUDE (reason),
    CASE
        WHEN ad_id IS NULL THEN 'no_ad'
        WHEN status IS NULL THEN 'no_status'
        WHEN upper(status) IN ('QRN', 'QUAR', 'ERROR') OR (platform = 'meta' AND upper(status) = 'QUARANTINED')
            THEN 'status'
        WHEN clock_time IS NULL THEN 'time'
    END AS refusal
FROM feed_rows
WHERE platform IN ('meta', 'tiktok', 'youtube')
