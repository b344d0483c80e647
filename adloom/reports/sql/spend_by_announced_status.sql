-- uses: white_space, facts, announcements
SELECT platform, announced_status, count(*) AS facts,
    coalesce(sum(spend) FILTER (currency = 'USD'), 0)::DECIMAL(28, 6) AS spend_usd,
    count(*) FILTER (upper(trim(ad_lifecycle_status, (FROM white_space))) <> announced_status) AS disagreeing
FROM facts
ASOF LEFT JOIN (
    SELECT ad_id, event_time, arg_max(lifecycle_status, arrival) AS announced_status FROM announcements GROUP BY ALL
) AS announced ON announced.ad_id = facts.ad_id AND timestamp_utc >= event_time
GROUP BY platform, announced_status
