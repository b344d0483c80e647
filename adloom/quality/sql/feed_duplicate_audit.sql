-- uses: feed_records
WITH versions AS (
    SELECT platform, slot, record, count(*) AS copies, count(*) OVER (PARTITION BY platform, slot) AS in_slot
    FROM feed_records
    GROUP BY platform, slot, record
)
SELECT platform, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS extra_copies,
    coalesce(sum((copies - 1) * (record ->> 'impressions')::BIGINT), 0)::BIGINT AS extra_impressions,
    count(DISTINCT slot) AS slots, count(DISTINCT slot) FILTER (in_slot > 1) AS conflicting_slots,
    max(in_slot) AS max_versions
FROM versions
GROUP BY platform
