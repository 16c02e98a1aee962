-- The d-th differences y of each line's series, for d from 0 to 2.
SELECT line_id, d, position,
    [avg_delay, once, once - lag(once) OVER (PARTITION BY line_id, d ORDER BY position)][d + 1] AS y
FROM (SELECT *, avg_delay - lag(avg_delay) OVER (PARTITION BY line_id ORDER BY position) AS once FROM series_points),
    unnest([0, 1, 2]) AS degrees (d)
QUALIFY y IS NOT NULL
