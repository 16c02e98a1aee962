SELECT line_id, service_date, row_number() OVER (PARTITION BY line_id ORDER BY service_date)::INT AS position,
    avg_delay, first_seen
FROM measured_days
WHERE avg_delay IS NOT NULL
