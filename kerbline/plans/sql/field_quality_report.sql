SELECT file_name, field,
    count(*) FILTER (value = '') AS blank,
    count(*) FILTER (value = 'null') AS null_text,
    count(*) FILTER (value NOT IN ('', 'null') AND sound IS NOT TRUE) AS unreadable,
    count(*) FILTER (value NOT IN ('', 'null') AND sound) AS readable,
    max(length(value))::INT AS max_length
FROM (
    SELECT file_name, field, coalesce(written, '') AS value,
        regexp_extract(value, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS whole,
        TRY_CAST(regexp_extract(
            value, '^[[:space:]]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
        ) AS DOUBLE) AS number,
        CASE
            WHEN field IN ('journey_pattern_id', 'timeframe', 'operator') THEN true
            WHEN field = 'ts' THEN number >= 0 AND number < 9e15
            WHEN field IN ('lon', 'lat') THEN isfinite(number)
            WHEN ends_with(field, '_id') THEN TRY_CAST(whole AS BIGINT) IS NOT NULL
            ELSE TRY_CAST(whole AS INT) IS NOT NULL
        END AS sound
    FROM pings UNPIVOT INCLUDE NULLS (written FOR field IN (COLUMNS(* EXCLUDE (file_name))))
)
GROUP BY ALL
