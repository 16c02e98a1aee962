WITH fixes AS (
    SELECT vehicle_id, service_date, ts, lon, lat,
        row_number() OVER (PARTITION BY vehicle_id, service_date ORDER BY ts, lon, lat) AS place
    FROM tidy_pings
    WHERE ts IS NOT NULL AND vehicle_id IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90 AND NOT (lon = 0 AND lat = 0)
),
moves AS (
    SELECT a.vehicle_id, a.service_date, (epoch_us(b.ts) - epoch_us(a.ts)) / 1e6 AS duration,
        2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance,
        duration > 0 AND duration <= 120 AND distance / duration <= 40 AS counted
    FROM fixes AS a
    LEFT JOIN fixes AS b ON a.vehicle_id = b.vehicle_id AND a.service_date = b.service_date AND b.place = a.place + 1
)
SELECT vehicle_id, service_date, count(*) FILTER (counted) AS hops, count(*) FILTER (NOT counted) AS rejected_hops,
    coalesce(sum(distance) FILTER (counted), 0) AS metres,
    sum(distance) FILTER (counted) / sum(duration) FILTER (counted) AS metres_per_second
FROM moves
GROUP BY ALL
