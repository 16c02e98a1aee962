WITH numbers AS (
    UNPIVOT (
        SELECT delay AS target, epoch_us(ts) / 1e6 AS ts,
            COLUMNS(* EXCLUDE (ts, service_date, journey_pattern_id, timeframe, operator))::DOUBLE
        FROM tidy_pings
        WHERE delay IS NOT NULL
    ) ON COLUMNS(* EXCLUDE (target)) INTO NAME field VALUE number
),
fields AS (
    SELECT unnest([
        'ts', 'line_id', 'direction', 'vehicle_journey_id', 'congestion', 'lon', 'lat', 'delay', 'block_id',
        'vehicle_id', 'stop_id', 'at_stop'
    ]) AS field
)
SELECT field, count(number) AS pairs,
    CASE WHEN count(DISTINCT number) > 1 AND count(DISTINCT target) > 1 THEN corr(number, target) END AS correlation
FROM fields LEFT JOIN numbers USING (field)
GROUP BY field
