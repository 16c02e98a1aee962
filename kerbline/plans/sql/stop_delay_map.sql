SELECT stop_id, lon, lat, departures, avg_reaching_delay
FROM (SELECT stop_id, count(*) AS departures, avg(delay) AS avg_reaching_delay FROM mixed_departures GROUP BY stop_id)
LEFT JOIN (
    SELECT stop_id, lon, lat
    FROM stop_sequence
    WHERE at_stop = 1 AND lon IS NOT NULL AND lat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY ts, lon, lat) = 1
) USING (stop_id)
