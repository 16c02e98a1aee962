SELECT line_id, p.service_date, p.avg_delay AS actual, b.avg_delay AS forecast, count(*) OVER whole AS pairs,
    avg(pow(p.avg_delay - b.avg_delay, 2)) OVER whole AS mse, sqrt(mse) AS rmse
FROM series_points AS p JOIN series_points AS b USING (line_id)
WHERE b.position = p.position - 1
WINDOW whole AS (PARTITION BY line_id)
