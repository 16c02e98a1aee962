-- Every record, split at its commas.
SELECT file_name, row_no, raw_text, len(f)::INT AS field_count, list_contains(f, 'null') AS marked,
    f[1] AS ts, f[2] AS line_id, f[3] AS direction, f[4] AS journey_pattern_id, f[5] AS timeframe,
    f[6] AS vehicle_journey_id, f[7] AS operator, f[8] AS congestion, f[9] AS lon, f[10] AS lat, f[11] AS delay,
    f[12] AS block_id, f[13] AS vehicle_id, f[14] AS stop_id, f[15] AS at_stop
FROM (SELECT *, string_split(raw_text, ',') AS f FROM ping_files)
