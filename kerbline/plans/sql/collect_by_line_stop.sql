SELECT line_id, stop_id, service_date, count(*) AS pings,
    list({'ts': ts, 'at_stop': at_stop, 'delay': delay} ORDER BY ts, at_stop NULLS FIRST, delay NULLS FIRST) AS readings
FROM tidy_pings
WHERE ts IS NOT NULL AND line_id IS NOT NULL AND stop_id IS NOT NULL
GROUP BY ALL
