-- Clean pings, numbered within their day, line and stop.
SELECT *, row_number() OVER (
    PARTITION BY service_date, line_id, stop_id
    ORDER BY ts, vehicle_id NULLS FIRST, at_stop NULLS FIRST, delay NULLS FIRST
) AS position
FROM tidy_pings
WHERE ts IS NOT NULL AND line_id IS NOT NULL AND stop_id IS NOT NULL
