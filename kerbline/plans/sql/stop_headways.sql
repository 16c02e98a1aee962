SELECT line_id, stop_id, service_date, count(*) AS headways, avg(gap) AS avg_seconds, max(gap) AS max_seconds,
    count(*) FILTER (gap < 60) AS bunched
FROM (
    SELECT *, (epoch_us(ts) - lag(epoch_us(ts))
        OVER (PARTITION BY line_id, stop_id, service_date ORDER BY ts)) / 1e6 AS gap
    FROM own_departures
)
WHERE gap IS NOT NULL
GROUP BY ALL
