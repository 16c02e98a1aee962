WITH hops AS (
    SELECT line_id, service_date, epoch_us(ts) - lag(epoch_us(ts)) OVER journey AS micros,
        delay::BIGINT - lag(delay) OVER journey AS rise,
        CASE WHEN at_stop = 1 THEN 'standing' WHEN at_stop = 0 AND congestion = 1 THEN 'congested'
            WHEN at_stop = 0 AND congestion = 0 THEN 'running' ELSE 'unknown' END AS state
    FROM journey_pings
    WHERE delay IS NOT NULL
    WINDOW journey AS (
        PARTITION BY timeframe, line_id, vehicle_id, vehicle_journey_id
        ORDER BY ts, delay, at_stop NULLS FIRST, congestion NULLS FIRST
    )
)
SELECT line_id, service_date, state, count(*) AS hops, sum(micros) / 1e6 AS seconds,
    sum(greatest(rise, 0))::BIGINT AS delay_gained, sum(greatest(-rise, 0))::BIGINT AS delay_recovered
FROM hops
WHERE micros IS NOT NULL
GROUP BY ALL
