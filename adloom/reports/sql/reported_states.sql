-- uses: white_space, facts
SELECT platform, ad_id, timestamp_utc, min(upper(trim(ad_lifecycle_status, (FROM white_space)))) AS lifecycle_status
FROM facts
WHERE ad_lifecycle_status IS NOT NULL
GROUP BY platform, ad_id, timestamp_utc
