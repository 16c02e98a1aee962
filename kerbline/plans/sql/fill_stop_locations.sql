WITH seen AS (
    SELECT if(written[2] IS NULL, 0, line_id) AS line, stop_id, at_stop, ts, lon, lat
    FROM loose_pings
    WHERE line IS NOT NULL AND stop_id IS NOT NULL
),
fixes AS (SELECT * FROM seen WHERE at_stop = 1 AND ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL),
own AS (SELECT * FROM fixes QUALIFY row_number() OVER (PARTITION BY line, stop_id ORDER BY ts, lon, lat) = 1),
shared AS (
    SELECT stop_id, lon, lat FROM fixes QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY ts, lon, lat) = 1
)
SELECT line AS line_id, stop_id, coalesce(own.lon, shared.lon) AS lon, coalesce(own.lat, shared.lat) AS lat,
    CASE WHEN own.lon IS NOT NULL THEN 'own' WHEN shared.lon IS NOT NULL THEN 'other_line' ELSE 'none' END AS source
FROM (SELECT DISTINCT line, stop_id FROM seen)
LEFT JOIN own USING (line, stop_id)
LEFT JOIN shared USING (stop_id)
