-- uses: reported_states
WITH RECURSIVE days AS (
    SELECT platform, ad_id, timestamp_utc::DATE AS day, arg_max(lifecycle_status, timestamp_utc) AS status
    FROM reported_states
    GROUP BY ALL
),
chances AS (
    SELECT platform, days.status, later.status AS next_status,
        count(*) / sum(count(*)) OVER (PARTITION BY platform, days.status) AS chance
    FROM days JOIN days AS later USING (platform, ad_id)
    WHERE later.day = days.day + 1
    GROUP BY platform, days.status, later.status
),
projected(platform, step, status, ads) AS (
    SELECT platform, 0, status, count(*)::DOUBLE
    FROM (SELECT platform, arg_max(status, day) AS status FROM days GROUP BY platform, ad_id)
    GROUP BY platform, status
    UNION ALL
    SELECT platform, step + 1, coalesce(next_status, status), sum(ads * coalesce(chance, 1))
    FROM projected LEFT JOIN chances USING (platform, status)
    WHERE step < 14
    GROUP BY ALL
)
SELECT platform, step, status AS lifecycle_status, coalesce(ads, 0) AS expected_ads
FROM (SELECT platform, status, unnest(range(15))::INT AS step FROM days GROUP BY platform, status)
LEFT JOIN projected USING (platform, step, status)
