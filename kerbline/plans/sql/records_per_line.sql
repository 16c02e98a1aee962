SELECT *, count(*) OVER (PARTITION BY file_name) AS active_lines
FROM (SELECT file_name, nullif(line_id, '') AS line_id, count(*) AS records FROM pings GROUP BY ALL)
