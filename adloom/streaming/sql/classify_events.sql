-- uses: status_events
SELECT msg_partition, msg_offset, ad_id, status,
    CASE
        WHEN status = 'PROCESSED' THEN 'ok'
        WHEN status IN ('ERROR', 'QUARANTINED') THEN 'error'
        ELSE 'neutral'
    END AS severity,
    coalesce(nullif(time_text, ''), strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%gZ')) AS shown_time
FROM status_events
