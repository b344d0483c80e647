-- uses: facts
WITH ages AS (
    SELECT platform, launch_week, ((timestamp_utc::DATE - launch_week) // 7)::INT AS age_weeks,
        count(DISTINCT ad_id) AS active_ads,
        coalesce(sum(impressions) FILTER (clicks IS NOT NULL), 0)::BIGINT AS shown,
        coalesce(sum(clicks) FILTER (impressions IS NOT NULL), 0)::BIGINT AS clicked,
        clicked / nullif(shown, 0) AS ctr
    FROM (
        SELECT *, date_trunc('week', min(timestamp_utc) OVER (PARTITION BY platform, ad_id))::DATE AS launch_week
        FROM facts
    )
    GROUP BY platform, launch_week, age_weeks
)
SELECT platform, launch_week, ages.age_weeks, launch.active_ads AS cohort_ads, ages.active_ads,
    ages.shown AS impressions,
    ages.clicked AS clicks, ages.ctr, ages.ctr / nullif(launch.ctr, 0) AS ctr_index
FROM ages JOIN (FROM ages WHERE age_weeks = 0) AS launch USING (platform, launch_week)
