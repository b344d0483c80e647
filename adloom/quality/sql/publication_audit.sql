-- uses: status_events
WITH stored AS (
    SELECT platform, ad_id, timestamp_utc, true AS is_fact,
        row_number() OVER (PARTITION BY platform, ad_id, timestamp_utc) AS nth
    FROM staged_ads
    WHERE timestamp_utc IS NOT NULL
),
published AS (
    SELECT platform, ad_id, event_time AS timestamp_utc, true AS is_message,
        row_number() OVER (PARTITION BY platform, ad_id, event_time) AS nth
    FROM status_events
    WHERE platform IS NOT NULL AND ad_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT platform, timestamp_utc::DATE AS day, count(is_fact) AS facts, count(is_message) AS messages,
    count(*) - count(is_message) AS unpublished_facts, count(*) - count(is_fact) AS surplus_messages,
    bool_or(coalesce(timestamp_utc < (SELECT min(timestamp_utc)::DATE FROM published), false)) AS before_log
FROM stored FULL JOIN published USING (platform, ad_id, timestamp_utc, nth)
GROUP BY ALL
