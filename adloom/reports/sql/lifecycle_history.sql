-- uses: reported_states
WITH runs AS (
    SELECT platform, ad_id, lifecycle_status, min(timestamp_utc) AS valid_from, count(*) AS observed_times
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY platform, ad_id ORDER BY timestamp_utc)
            - row_number() OVER (PARTITION BY platform, ad_id, lifecycle_status ORDER BY timestamp_utc) AS run
        FROM reported_states
    )
    GROUP BY platform, ad_id, lifecycle_status, run
)
SELECT platform, ad_id, (row_number() OVER ad)::INT AS version, lifecycle_status, valid_from,
    lead(valid_from) OVER ad AS valid_to, valid_to IS NULL AS is_current, observed_times
FROM runs
WINDOW ad AS (PARTITION BY platform, ad_id ORDER BY valid_from)
