SELECT p.line_id, p.position - 22 AS step, p.service_date, p.avg_delay AS actual,
    closing.avg_delay + step * (closing.avg_delay - opening.avg_delay) / 21 AS forecast,
    sqrt(avg(pow(actual - forecast, 2)) OVER (PARTITION BY p.line_id)) AS rmse
FROM series_points AS p
JOIN series_points AS opening ON opening.line_id = p.line_id AND opening.position = 1
JOIN series_points AS closing ON closing.line_id = p.line_id AND closing.position = 22
WHERE p.position > 22
