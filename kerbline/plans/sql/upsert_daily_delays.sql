SELECT line_id, service_date, count(*) AS pings, avg(delay) AS avg_delay, max(first_file) AS last_file
FROM (
    SELECT line_id, service_date, delay, written, min(file_name) AS first_file
    FROM loose_pings
    WHERE NOT list_contains(written, 'null') AND ts IS NOT NULL AND line_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
