WITH everything AS (
    FROM (
        UNPIVOT (
            SELECT COLUMNS('^(line|vehicle|block|stop)_|direction|congestion|delay|at_stop')::BIGINT FROM tidy_pings
        )
        ON COLUMNS(*) INTO NAME field VALUE whole
    )
    UNION ALL BY NAME
    FROM (UNPIVOT (SELECT lon, lat FROM tidy_pings) ON COLUMNS(*) INTO NAME field VALUE degrees)
    UNION ALL BY NAME
    FROM (
        UNPIVOT (SELECT journey_pattern_id, timeframe, operator FROM tidy_pings)
        ON COLUMNS(*) INTO NAME field VALUE words
    )
    UNION ALL BY NAME
    SELECT unnest([
        'line_id', 'direction', 'journey_pattern_id', 'timeframe', 'vehicle_journey_id', 'operator', 'congestion',
        'lon', 'lat', 'delay', 'block_id', 'vehicle_id', 'stop_id', 'at_stop'
    ]) AS field
)
SELECT field, count(number) + count(words) AS n, coalesce(avg(whole), avg(degrees)) AS mean,
    stddev_samp(number) AS stddev, min(number) AS min_value, max(number) AS max_value,
    min(words) AS min_text, max(words) AS max_text
FROM (SELECT *, coalesce(whole::DOUBLE, degrees) AS number FROM everything)
GROUP BY field
