SELECT line_id, service_date, count(*) AS departures, count(*) FILTER (delay < -60) AS early,
    count(*) FILTER (delay > 300) AS late, avg((delay BETWEEN -60 AND 300)::INT) AS on_time_share
FROM own_departures
WHERE delay IS NOT NULL
GROUP BY ALL
