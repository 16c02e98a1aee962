SELECT floor(round(lon * 1e6) / 2000)::INT AS cell_x, floor(round(lat * 1e6) / 2000)::INT AS cell_y, count(*) AS pings,
    count(*) FILTER (congestion = 1) AS congested_pings,
    count(DISTINCT line_id) FILTER (congestion = 1) AS congested_lines,
    count(*) FILTER (congestion = 1) / count(*) AS congested_share
FROM tidy_pings
WHERE at_stop = 0 AND abs(lon) <= 180 AND abs(lat) <= 90 AND NOT (lon = 0 AND lat = 0)
GROUP BY cell_x, cell_y
HAVING congested_pings > 0
