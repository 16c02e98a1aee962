SELECT line_id,
    row_number() OVER (
        PARTITION BY line_id ORDER BY ts, vehicle_id NULLS FIRST, stop_id NULLS FIRST, delay NULLS FIRST
    ) AS position,
    ts, vehicle_id, stop_id, delay
FROM tidy_pings
WHERE ts IS NOT NULL AND line_id IS NOT NULL
