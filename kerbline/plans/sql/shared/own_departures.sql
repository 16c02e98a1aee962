-- Departures, with each vehicle followed on its own.
SELECT *, lead(ts) OVER own AS next_ts
FROM tidy_pings
WHERE ts IS NOT NULL AND line_id IS NOT NULL AND stop_id IS NOT NULL AND vehicle_id IS NOT NULL
WINDOW own AS (
    PARTITION BY service_date, line_id, stop_id, vehicle_id ORDER BY ts, at_stop NULLS FIRST, delay NULLS FIRST
)
QUALIFY at_stop = 1 AND lead(at_stop) OVER own = 0
