-- Every raw ping, typed, with its fields as they were written.
SELECT
    t.stamp AS ts,
    TRY_CAST(regexp_extract(t.line_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS line_id,
    TRY_CAST(regexp_extract(t.direction, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT) AS direction,
    nullif(t.journey_pattern_id, '') AS journey_pattern_id,
    nullif(t.timeframe, '') AS timeframe,
    TRY_CAST(regexp_extract(t.vehicle_journey_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)
        AS vehicle_journey_id,
    nullif(t.operator, '') AS operator,
    TRY_CAST(regexp_extract(t.congestion, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT) AS congestion,
    CASE WHEN isfinite(t.lon_number) THEN t.lon_number END AS lon,
    CASE WHEN isfinite(t.lat_number) THEN t.lat_number END AS lat,
    TRY_CAST(regexp_extract(t.delay, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT) AS delay,
    TRY_CAST(regexp_extract(t.block_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS block_id,
    TRY_CAST(regexp_extract(t.vehicle_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS vehicle_id,
    TRY_CAST(regexp_extract(t.stop_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT) AS stop_id,
    TRY_CAST(regexp_extract(t.at_stop, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT) AS at_stop,
    t.stamp::DATE AS service_date,
    [
        t.ts, t.line_id, t.direction, t.journey_pattern_id, t.timeframe, t.vehicle_journey_id, t.operator,
        t.congestion, t.lon, t.lat, t.delay, t.block_id, t.vehicle_id, t.stop_id, t.at_stop
    ] AS written,
    t.file_name
FROM (
    SELECT *, make_timestamp(CASE WHEN ts_number >= 0 AND ts_number < 9e15 THEN floor(ts_number)::BIGINT END) AS stamp
    FROM (
        SELECT *,
            TRY_CAST(regexp_extract(
                ts, '^[[:space:]]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
            ) AS DOUBLE) AS ts_number,
            TRY_CAST(regexp_extract(
                lon, '^[[:space:]]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
            ) AS DOUBLE) AS lon_number,
            TRY_CAST(regexp_extract(
                lat, '^[[:space:]]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
            ) AS DOUBLE) AS lat_number
        FROM text_pings
    )
) AS t
