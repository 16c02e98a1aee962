SELECT line_id, max(p.service_date) AS train_end, avg(p.avg_delay - b.avg_delay) AS drift,
    if(count(DISTINCT p.avg_delay - b.avg_delay) > 1, var_pop(p.avg_delay - b.avg_delay), 0) AS variance,
    21 * (ln(2 * pi() * nullif(variance, 0)) + 1) + 4 AS aic
FROM series_points AS p JOIN series_points AS b USING (line_id)
WHERE b.position = p.position - 1 AND p.position <= 22
GROUP BY line_id
HAVING count(*) = 21
