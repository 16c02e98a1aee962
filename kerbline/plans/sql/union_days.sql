SELECT service_date, count(*) FILTER (stored) AS from_pings, count(*) FILTER (NOT stored) AS from_files,
    count(DISTINCT written) AS distinct_rows
FROM (
    SELECT service_date, written, true AS stored FROM loose_pings
    UNION ALL
    SELECT service_date, [nullif(field, '') FOR field IN string_split(raw_text, ',')], false
    FROM read_records
    WHERE field_count = 15
)
GROUP BY service_date
