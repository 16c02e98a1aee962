WITH journeys AS (
    SELECT timeframe, line_id, vehicle_id, vehicle_journey_id, min(ts) AS start_ts, max(ts) AS end_ts,
        first(delay ORDER BY ts, delay) AS outbound, last(delay ORDER BY ts, delay) AS end_delay
    FROM journey_pings
    WHERE delay IS NOT NULL
    GROUP BY ALL
),
turns AS (
    SELECT line_id, outbound, lag(end_delay) OVER duty AS inbound,
        (epoch_us(start_ts) - lag(epoch_us(end_ts)) OVER duty) / 1e6 AS layover
    FROM journeys
    WINDOW duty AS (PARTITION BY timeframe, vehicle_id ORDER BY start_ts, line_id, vehicle_journey_id)
)
SELECT line_id, count(*) AS turnarounds, avg(layover) AS avg_layover_seconds, avg(inbound) AS avg_inbound_delay,
    avg(outbound) AS avg_outbound_delay,
    CASE WHEN min(inbound) < max(inbound) THEN regr_slope(outbound, inbound) END AS carry_over
FROM turns
WHERE layover >= 0
GROUP BY ALL
