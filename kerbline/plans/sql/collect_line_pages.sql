SELECT line_id, (position - 1) // 1000 + 1 AS page, min(ts) AS page_start, count(*) AS pings,
    list({'ts': ts, 'delay': delay} ORDER BY position) AS readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ts, delay NULLS FIRST) AS position
    FROM tidy_pings
    WHERE ts IS NOT NULL AND line_id IS NOT NULL
)
GROUP BY ALL
