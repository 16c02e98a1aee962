WITH RECURSIVE arrivals AS (
    SELECT timeframe, line_id, vehicle_id, vehicle_journey_id, stop_id, epoch_us(min(ts)) AS micros
    FROM tidy_pings
    WHERE timeframe IS NOT NULL AND line_id IS NOT NULL AND vehicle_id IS NOT NULL AND vehicle_journey_id IS NOT NULL
        AND at_stop = 1 AND ts IS NOT NULL AND stop_id IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT from_stop, to_stop, median(duration::DOUBLE) AS cost
    FROM (
        SELECT stop_id AS from_stop, lead(stop_id) OVER journey AS to_stop,
            lead(micros) OVER journey - micros AS duration
        FROM arrivals
        WINDOW journey AS (PARTITION BY timeframe, line_id, vehicle_id, vehicle_journey_id ORDER BY micros, stop_id)
    )
    WHERE to_stop IS NOT NULL
    GROUP BY ALL
),
best (stop_id, micros) USING KEY (stop_id) AS (
    SELECT DISTINCT stop_id, 0::DOUBLE FROM arrivals WHERE line_id = 747
    UNION ALL
    SELECT links.to_stop, min(best.micros + links.cost)
    FROM best
    JOIN links ON links.from_stop = best.stop_id
    LEFT JOIN recurring.best AS known ON known.stop_id = links.to_stop
    WHERE known.micros IS NULL OR best.micros + links.cost < known.micros
    GROUP BY links.to_stop
)
SELECT stop_id, micros / 1e6 AS seconds FROM best
