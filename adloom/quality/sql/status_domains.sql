-- uses: feed_rows
SELECT if(reason IS NULL, 'unified_ads', 'ads_quarantine') AS table_name, full_status AS pipeline_status,
    count(*) AS row_count, count(DISTINCT status) AS spellings,
    CASE
        WHEN full_status IN ('RECEIVED', 'VALIDATED', 'ENRICHED', 'PUBLISHED', 'PROCESSED') THEN reason IS NULL
        ELSE reason IS NOT DISTINCT FROM 'status'
    END AS is_expected
FROM feed_rows
GROUP BY ALL
