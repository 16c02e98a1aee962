WITH arrivals AS (
    SELECT *
    FROM tidy_pings
    WHERE timeframe IS NOT NULL AND line_id IS NOT NULL AND vehicle_id IS NOT NULL AND vehicle_journey_id IS NOT NULL
        AND at_stop = 1 AND ts IS NOT NULL AND stop_id IS NOT NULL AND delay IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY timeframe, line_id, vehicle_id, vehicle_journey_id, stop_id ORDER BY ts, delay
    ) = 1
),
rides AS (
    SELECT line_id, stop_id AS from_stop, lead(stop_id) OVER journey AS to_stop,
        (lead(epoch_us(ts)) OVER journey - epoch_us(ts)) / 1e6 AS duration,
        lead(delay::BIGINT) OVER journey - delay AS gain
    FROM arrivals
    WINDOW journey AS (PARTITION BY timeframe, line_id, vehicle_id, vehicle_journey_id ORDER BY ts, stop_id)
)
SELECT line_id, from_stop, to_stop, count(*) AS runs, median(duration) AS median_seconds, avg(gain) AS avg_delay_gain
FROM rides
WHERE to_stop IS NOT NULL
GROUP BY ALL
