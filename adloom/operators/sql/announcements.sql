-- uses: lifecycle_events
SELECT * FROM lifecycle_events WHERE ad_id IS NOT NULL AND event_time IS NOT NULL AND lifecycle_status IS NOT NULL
