-- The rows that the SQL rules refuse, without their raw records.
-- uses: screened_rows
SELECT ad_id, platform, clock_time AS timestamp_utc, status AS pipeline_status, refusal AS reason
FROM screened_rows
WHERE refusal IS NOT NULL
