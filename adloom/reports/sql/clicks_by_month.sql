-- uses: facts
SELECT *, (row_number() OVER (ORDER BY year, month))::INT AS position
FROM (
    SELECT year(timestamp_utc)::INT AS year, month(timestamp_utc)::INT AS month, sum(clicks)::BIGINT AS total_clicks
    FROM facts
    GROUP BY ALL
)
