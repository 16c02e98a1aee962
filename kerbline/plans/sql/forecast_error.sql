SELECT line_id, count(*) AS pairs, avg(pow(p.avg_delay - b.avg_delay, 2)) AS mse, sqrt(mse) AS rmse
FROM series_points AS p JOIN series_points AS b USING (line_id)
WHERE b.position = p.position - 1
GROUP BY line_id
