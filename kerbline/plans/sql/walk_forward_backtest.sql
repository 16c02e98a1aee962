WITH histories AS (
    SELECT line_id, p.position, p.avg_delay AS actual, list(b.avg_delay ORDER BY b.position) AS y
    FROM series_points AS p JOIN series_points AS b USING (line_id)
    WHERE p.position > 22 AND b.position < p.position
    GROUP BY ALL
)
SELECT line_id, d, count(*)::INT AS test_points,
    sqrt(avg(pow(actual - CASE d
        WHEN 0 THEN list_avg(y)
        WHEN 1 THEN y[-1] + (y[-1] - y[1]) / (len(y) - 1)
        ELSE y[-1] + (y[-1] - y[-2]) + ((y[-1] - y[-2]) - (y[2] - y[1])) / (len(y) - 2)
    END, 2))) AS rmse
FROM histories, unnest([0, 1, 2]) AS degrees (d)
GROUP BY line_id, d
