SELECT service_date, line_id, stop_id, a.position, a.ts, a.at_stop, a.delay,
    b.ts AS next_ts, b.at_stop AS next_at_stop, b.delay AS next_delay
FROM stop_sequence AS a JOIN stop_sequence AS b USING (service_date, line_id, stop_id)
WHERE b.position = a.position + 1
