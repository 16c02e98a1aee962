-- The features of each line and day, from the pings.
SELECT line_id, service_date, congestions, coalesce(stops, 0) AS stops, avg_delay,
    strftime(first_ts, '%a %b') || lpad(day(first_ts)::VARCHAR, 3, ' ')
        || strftime(first_ts, ' %H:%M:%S %Y') AS first_seen
FROM (
    SELECT line_id, service_date, avg(delay) AS avg_delay, min(ts) AS first_ts,
        count(DISTINCT ts) FILTER (congestion = 1 AND at_stop = 0) AS congestions
    FROM tidy_pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (SELECT line_id, service_date, count(*) AS stops FROM mixed_departures GROUP BY ALL)
    USING (line_id, service_date)
