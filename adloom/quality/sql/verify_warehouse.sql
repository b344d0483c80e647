-- uses: device_domain_check
SELECT *, CASE check_name WHEN 'staging_rows' THEN true WHEN 'fact_rows' THEN observed > 0
    ELSE observed = 0 END AS passed
FROM (
    UNPIVOT (
        SELECT count(*) AS staging_rows, count(timestamp_utc) AS fact_rows,
            count(*) - count(timestamp_utc) AS rows_lost,
            count(*) FILTER (pipeline_status IN ('QUARANTINED', 'QUAR', 'QRN', 'ERROR')) AS quarantine_leaks,
            count(timestamp_utc) FILTER (device_type IS NULL) AS unjoined_facts,
            count(DISTINCT platform) FILTER (timestamp_utc IS NULL) AS platform_totals_differ,
            (SELECT count(*) FROM device_domain_check WHERE NOT is_expected) AS unexpected_devices
        FROM staged_ads
    ) ON COLUMNS(*) INTO NAME check_name VALUE observed
)
