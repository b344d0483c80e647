-- uses: status_events
SELECT count(*) AS total_events, count(*) FILTER (NOT is_quarantined) AS valid_count,
    count(*) FILTER (is_quarantined) AS quarantined_count,
    (round_even(1000 * valid_count / greatest(total_events, 1), 0) / 10)::DECIMAL(4, 1) AS valid_pct,
    (round_even(1000 * quarantined_count / greatest(total_events, 1), 0) / 10)::DECIMAL(4, 1) AS quarantined_pct,
    coalesce(sum(shown_views), 0)::BIGINT AS total_video_views
FROM status_events
