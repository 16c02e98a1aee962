WITH days AS (SELECT * FROM labelled_days),
moments AS (
    SELECT line_id, count(*) AS n, avg(congestions) AS mx, avg(stops) AS mz, avg(avg_delay) AS my,
        var_pop(congestions) AS xx, var_pop(stops) AS zz, covar_pop(congestions, stops) AS xz,
        covar_pop(congestions, avg_delay) AS xy, covar_pop(stops, avg_delay) AS zy,
        count(*) >= 4 AND count(DISTINCT congestions) > 1 AND count(DISTINCT stops) > 1
            AND pow(corr(congestions, stops), 2) <= 0.999999 AS determined
    FROM days
    GROUP BY line_id
),
models AS (
    SELECT line_id, n,
        CASE WHEN determined THEN (xy * zz - zy * xz) / (xx * zz - xz * xz) END AS congestions_coef,
        CASE WHEN determined THEN (zy * xx - xy * xz) / (xx * zz - xz * xz) END AS stops_coef,
        my - congestions_coef * mx - stops_coef * mz AS intercept
    FROM moments
)
SELECT line_id, n AS examples, intercept, congestions_coef, stops_coef,
    sqrt(avg(pow(avg_delay - intercept - congestions_coef * congestions - stops_coef * stops, 2))) AS rmse
FROM models JOIN days USING (line_id)
GROUP BY ALL
