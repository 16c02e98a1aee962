-- One numbered point per line and day.
SELECT line_id, service_date, max(avg_delay) AS avg_delay,
    row_number() OVER (PARTITION BY line_id ORDER BY service_date)::INT AS position
FROM dated_archives
WHERE archive = 'series' AND line_id IS NOT NULL AND service_date IS NOT NULL AND avg_delay IS NOT NULL
GROUP BY line_id, service_date
