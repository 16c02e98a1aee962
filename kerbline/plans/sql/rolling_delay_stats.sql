SELECT line_id, p.service_date, p.avg_delay,
    CASE WHEN count(*) = 7 THEN avg(w.avg_delay) END AS rolling_mean,
    CASE WHEN count(*) = 7 THEN stddev_samp(w.avg_delay) END AS rolling_std
FROM series_points AS p JOIN series_points AS w USING (line_id)
WHERE p.position - w.position BETWEEN 0 AND 6
GROUP BY ALL
