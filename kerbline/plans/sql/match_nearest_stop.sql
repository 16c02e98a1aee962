WITH strays AS (
    SELECT DISTINCT ts, vehicle_id, lon, lat
    FROM loose_pings
    WHERE stop_id IS NULL AND ts IS NOT NULL AND vehicle_id IS NOT NULL
        AND abs(lon) <= 180 AND abs(lat) <= 90 AND NOT (lon = 0 AND lat = 0)
),
nearest AS (
    SELECT p.*, s.stop_id AS nearest_stop,
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(s.lat - p.lat) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2)))) AS metres
    FROM strays AS p JOIN stop_sites AS s ON s.lat BETWEEN p.lat - 0.01 AND p.lat + 0.01
    WHERE metres <= 200
    QUALIFY row_number() OVER (PARTITION BY p.ts, p.vehicle_id, p.lon, p.lat ORDER BY metres, s.stop_id) = 1
)
SELECT * FROM strays LEFT JOIN nearest USING (ts, vehicle_id, lon, lat)
