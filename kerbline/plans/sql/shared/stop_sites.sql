-- Each stop at its earliest valid position.
SELECT stop_id, lon, lat
FROM loose_pings
WHERE at_stop = 1 AND ts IS NOT NULL AND stop_id IS NOT NULL
    AND abs(lon) <= 180 AND abs(lat) <= 90 AND NOT (lon = 0 AND lat = 0)
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY ts, lon, lat) = 1
