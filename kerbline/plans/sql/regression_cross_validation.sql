WITH folds AS (
    SELECT line_id, held.service_date,
        held.congestions - avg(rest.congestions) AS x, held.stops - avg(rest.stops) AS z,
        held.avg_delay - avg(rest.avg_delay) AS y,
        var_pop(rest.congestions) AS xx, var_pop(rest.stops) AS zz, covar_pop(rest.congestions, rest.stops) AS xz,
        covar_pop(rest.congestions, rest.avg_delay) AS xy, covar_pop(rest.stops, rest.avg_delay) AS zy,
        count(DISTINCT rest.congestions) > 1 AND count(DISTINCT rest.stops) > 1
            AND pow(corr(rest.congestions, rest.stops), 2) <= 0.999999 AS determined
    FROM labelled_days AS held JOIN labelled_days AS rest USING (line_id)
    WHERE rest.service_date <> held.service_date
    GROUP BY line_id, held.service_date, held.congestions, held.stops, held.avg_delay
)
SELECT line_id, count(*) AS examples, sqrt(avg(y * y)) AS mean_rmse,
    CASE WHEN bool_and(determined)
        THEN sqrt(avg(pow(y - (x * (xy * zz - zy * xz) + z * (zy * xx - xy * xz)) / (xx * zz - xz * xz), 2)))
    END AS linear_rmse
FROM folds
GROUP BY line_id
HAVING count(*) >= 5
