SELECT timeframe, line_id, vehicle_id, vehicle_journey_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pings,
    count(DISTINCT stop_id) FILTER (at_stop = 1) AS stops_served,
    count(*) FILTER (congestion = 1 AND at_stop = 0) AS congested_pings,
    first(delay ORDER BY ts, delay) FILTER (delay IS NOT NULL) AS start_delay,
    last(delay ORDER BY ts, delay) FILTER (delay IS NOT NULL) AS end_delay,
    avg(delay) AS avg_delay
FROM tidy_pings
WHERE timeframe IS NOT NULL AND line_id IS NOT NULL AND vehicle_id IS NOT NULL AND vehicle_journey_id IS NOT NULL
    AND ts IS NOT NULL
GROUP BY ALL
