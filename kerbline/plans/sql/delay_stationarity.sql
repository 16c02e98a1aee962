SELECT line_id, d, count(*) AS changes,
    CASE WHEN count(DISTINCT previous) > 1 AND count(DISTINCT change) > 1 AND abs(corr(change, previous)) < 1 - 1e-12
        THEN regr_slope(change, previous) / sqrt(
            regr_syy(change, previous) * (1 - regr_r2(change, previous)) / (count(*) - 2) / regr_sxx(change, previous)
        )
    END AS statistic,
    -2.86154 - 2.8903 / changes - 4.234 / pow(changes, 2) - 40.04 / pow(changes, 3) AS critical_value,
    statistic < critical_value AS stationary
FROM (
    SELECT line_id, d, b.y AS previous, a.y - b.y AS change
    FROM differenced_points AS a JOIN differenced_points AS b USING (line_id, d)
    WHERE b.position = a.position - 1
)
GROUP BY line_id, d
HAVING count(*) >= 10
