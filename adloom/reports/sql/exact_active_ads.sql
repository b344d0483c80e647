-- The true numbers that the sketches estimate.
-- uses: facts
SELECT platform, grain, date_trunc(grain, timestamp_utc)::DATE AS period_start, count(*) AS facts,
    count(DISTINCT ad) AS ads
FROM (SELECT *, (platform, ad_id) AS ad, unnest(['day', 'week', 'month']) AS grain FROM facts)
GROUP BY GROUPING SETS ((platform, grain, period_start), (grain, period_start))
