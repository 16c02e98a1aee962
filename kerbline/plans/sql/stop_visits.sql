WITH ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY vehicle_id, service_date ORDER BY ts, line_id, stop_id, at_stop NULLS FIRST, delay NULLS FIRST
    ) AS place
    FROM tidy_pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL AND stop_id IS NOT NULL AND vehicle_id IS NOT NULL
),
standing AS (
    SELECT *, place - row_number()
        OVER (PARTITION BY vehicle_id, service_date, line_id, stop_id ORDER BY place) AS island
    FROM ordered
    WHERE at_stop = 1
)
SELECT vehicle_id, service_date,
    row_number() OVER (PARTITION BY vehicle_id, service_date ORDER BY min(place))::INT AS visit_no,
    line_id, stop_id, count(*) AS pings, min(ts) AS arrival_ts,
    (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS dwell_seconds,
    first(delay ORDER BY place) AS arrival_delay, last(delay ORDER BY place) AS departure_delay
FROM standing
GROUP BY vehicle_id, service_date, line_id, stop_id, island
