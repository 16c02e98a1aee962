WITH calls AS (
    SELECT stop_id, line_id, min(epoch_us(ts)) AS arrives, max(epoch_us(ts)) AS leaves, row_number() OVER () AS number,
        count(*) OVER (PARTITION BY stop_id, line_id) AS arrivals
    FROM journey_pings
    WHERE at_stop = 1 AND stop_id IS NOT NULL
    GROUP BY timeframe, line_id, vehicle_id, vehicle_journey_id, stop_id
),
waits AS (
    SELECT own.stop_id, own.line_id AS from_line, onward.line_id AS to_line, own.arrivals, own.number,
        min(onward.leaves - own.arrives) / 1e6 AS wait
    FROM calls AS own
    JOIN calls AS onward ON own.stop_id = onward.stop_id AND own.line_id != onward.line_id
    WHERE onward.leaves - own.arrives BETWEEN 0 AND 3600000000
    GROUP BY ALL
)
SELECT stop_id, from_line, to_line, arrivals, count(*) AS connections, avg(wait) AS avg_wait_seconds,
    max(wait) AS max_wait_seconds
FROM waits
GROUP BY ALL
