-- uses: status_events
WITH running AS (
    SELECT platform, ad_id, event_time::DATE AS day, (sum(spend) OVER so_far)::DECIMAL(28, 6) AS spend_so_far,
        count(*) OVER so_far AS events_so_far, arrived_at AS alerted_at
    FROM status_events
    WHERE currency = 'USD' AND spend IS NOT NULL AND platform IS NOT NULL AND ad_id IS NOT NULL
        AND event_time IS NOT NULL
    WINDOW so_far AS (PARTITION BY platform, ad_id, event_time::DATE ORDER BY arrival)
)
SELECT *
FROM running
WHERE spend_so_far >= 50
QUALIFY row_number() OVER (PARTITION BY platform, ad_id, day ORDER BY events_so_far) = 1
