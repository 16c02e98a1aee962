WITH RECURSIVE walks AS (
    SELECT a.stop_id AS here, b.stop_id AS there
    FROM stop_sites AS a JOIN stop_sites AS b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 50
),
reached AS (
    SELECT here, there FROM walks
    UNION
    SELECT reached.here, walks.there FROM reached JOIN walks ON walks.here = reached.there
)
SELECT here AS stop_id, min(there) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY here
