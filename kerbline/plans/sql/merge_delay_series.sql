SELECT line_id, service_date, coalesce(m.avg_delay, a.avg_delay) AS avg_delay,
    if(m.avg_delay IS NULL, 'archive', 'pings') AS source
FROM series_points AS a FULL JOIN (SELECT * FROM measured_days WHERE avg_delay IS NOT NULL) AS m
    USING (line_id, service_date)
