SELECT operator, service_date, count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles,
    count(DISTINCT line_id) AS active_lines, avg(delay) AS avg_delay,
    count(*) FILTER (congestion = 1 AND at_stop = 0) / count(*) AS congested_share
FROM tidy_pings
WHERE ts IS NOT NULL AND operator IS NOT NULL
GROUP BY GROUPING SETS ((operator, service_date), (operator))
