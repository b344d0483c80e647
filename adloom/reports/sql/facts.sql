SELECT * FROM staged_ads WHERE timestamp_utc IS NOT NULL
