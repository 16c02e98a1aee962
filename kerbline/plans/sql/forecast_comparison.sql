SELECT p.line_id, count(*)::INT AS test_points, sqrt(avg(pow(p.avg_delay - b.avg_delay, 2))) AS naive_rmse,
    sqrt(avg(pow(
        p.avg_delay - closing.avg_delay - (p.position - 22) * (closing.avg_delay - opening.avg_delay) / 21, 2
    ))) AS arima_rmse,
    if(arima_rmse < naive_rmse - 0.000001, 'arima', 'naive') AS winner
FROM series_points AS p
JOIN series_points AS opening ON opening.line_id = p.line_id AND opening.position = 1
JOIN series_points AS closing ON closing.line_id = p.line_id AND closing.position = 22
JOIN series_points AS b ON b.line_id = p.line_id AND b.position = p.position - 1
WHERE p.position > 22
GROUP BY p.line_id
