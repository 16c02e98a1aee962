SELECT line_id, p.service_date, p.avg_delay, avg(w.avg_delay) AS prior_mean, stddev_samp(w.avg_delay) AS prior_std,
    (p.avg_delay - prior_mean) / prior_std AS score
FROM series_points AS p JOIN series_points AS w USING (line_id)
WHERE p.position - w.position BETWEEN 1 AND 7
GROUP BY line_id, p.service_date, p.avg_delay
HAVING count(*) = 7 AND count(DISTINCT w.avg_delay) > 1 AND abs(score) > 3
