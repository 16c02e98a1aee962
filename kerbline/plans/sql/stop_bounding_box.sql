SELECT min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat
FROM (
    SELECT if(written[2] IS NULL, 0, line_id) AS line, stop_id, lon, lat
    FROM loose_pings
    WHERE at_stop = 1 AND ts IS NOT NULL AND line IS NOT NULL AND stop_id IS NOT NULL AND lon IS NOT NULL
        AND lat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line, stop_id ORDER BY ts, lon, lat) = 1
)
