WITH kept AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY line_id ORDER BY ts) + INTERVAL 120 SECOND, true) AS opens
    FROM tidy_pings
    WHERE congestion = 1 AND at_stop = 0 AND ts IS NOT NULL AND line_id IS NOT NULL
)
SELECT line_id, min(ts) AS start_ts, max(ts) AS end_ts, count(DISTINCT ts) AS instants,
    count(DISTINCT vehicle_id) AS vehicles
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY line_id ORDER BY ts) AS episode FROM kept)
GROUP BY line_id, episode
