SELECT line_id, service_date, count(*) AS pings,
    list({'ts': ts, 'delay': delay} ORDER BY ts, delay NULLS FIRST) AS readings
FROM tidy_pings
WHERE ts IS NOT NULL AND line_id IS NOT NULL
GROUP BY ALL
