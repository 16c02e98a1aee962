-- The autocorrelation and its band by lag, for the d-th differences of each line that are not constant.
WITH centred AS (
    SELECT line_id, d, position, y - avg(y) OVER whole AS e, count(*) OVER whole AS n
    FROM differenced_points
    WINDOW whole AS (PARTITION BY line_id, d)
    QUALIFY min(y) OVER whole < max(y) OVER whole
),
by_lag AS (
    SELECT line_id, d, n, a.position - b.position AS k,
        sum(a.e * b.e)
            / first_value(sum(a.e * b.e)) OVER (PARTITION BY line_id, d ORDER BY a.position - b.position) AS r
    FROM centred AS a JOIN centred AS b USING (line_id, d, n)
    WHERE a.position - b.position BETWEEN 0 AND 15
    GROUP BY line_id, d, n, a.position - b.position
)
SELECT *, CASE WHEN k = 0 THEN 0 ELSE 1.96 * sqrt((2 * sum(r * r) OVER earlier - 1) / n) END AS band
FROM by_lag
WINDOW earlier AS (PARTITION BY line_id, d ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
