SELECT line_id, strftime(ts, '%a') AS day_label, hour(ts)::INT AS hour_of_day, count(*) AS pings,
    avg(delay) AS avg_delay,
    median(delay::DOUBLE) AS median_delay, count(*) FILTER (congestion = 1 AND at_stop = 0) AS congested_pings
FROM tidy_pings
WHERE ts IS NOT NULL AND line_id IS NOT NULL AND delay IS NOT NULL
GROUP BY ALL
