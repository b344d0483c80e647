-- uses: readable_quotes
SELECT currency, rate_time, max(rate) AS rate, count(*) AS quotes,
    rate_time = date_trunc('hour', rate_time) AND coalesce(max(rate), 0) <> 0 AS usable
FROM readable_quotes
GROUP BY currency, rate_time
