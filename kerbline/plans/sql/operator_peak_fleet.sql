WITH reports AS (
    SELECT DISTINCT operator, vehicle_id, ts
    FROM tidy_pings
    WHERE ts IS NOT NULL AND operator IS NOT NULL AND vehicle_id IS NOT NULL
),
fleets AS (
    SELECT own.operator, own.ts, count(DISTINCT recent.vehicle_id) AS vehicles,
        timezone('America/St_Johns', timezone('UTC', own.ts)) AS clock
    FROM (SELECT *, epoch_us(ts) // 120000000 - unnest([0, 1]) AS period FROM reports) AS own
    JOIN reports AS recent ON own.operator = recent.operator AND own.period = epoch_us(recent.ts) // 120000000
    WHERE recent.ts <= own.ts AND recent.ts > own.ts - INTERVAL 120 SECOND
    GROUP BY own.operator, own.ts
)
SELECT operator, clock::DATE AS local_date, vehicles AS peak_vehicles, ts AS peak_ts,
    strftime(clock, '%H:%M:%S') AS peak_local_time
FROM fleets
QUALIFY row_number() OVER (PARTITION BY operator, local_date ORDER BY vehicles DESC, ts) = 1
