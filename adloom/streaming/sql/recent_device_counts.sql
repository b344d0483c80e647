-- uses: recent_events
SELECT device_type, count(*) AS events, (row_number() OVER (ORDER BY count(*) DESC, device_type))::INT AS position
FROM recent_events
WHERE device_type IS NOT NULL
GROUP BY device_type
