-- The last Yule-Walker coefficient of each order k.
WITH RECURSIVE solved AS (
    SELECT line_id, d, n, 1 AS k, list(r ORDER BY k) AS r, [arg_min(r, k)] AS phi
    FROM autocorrelations
    WHERE k > 0
    GROUP BY line_id, d, n
    UNION ALL
    SELECT line_id, d, n, k + 1, r, list_append([phi[j] - newest * phi[k + 1 - j] FOR j IN range(1, k + 1)], newest)
    FROM (
        SELECT *,
            (r[k + 1] - list_dot_product(phi, list_reverse(r[1:k]))) / (1 - list_dot_product(phi, r[1:k])) AS newest
        FROM solved
        WHERE k < len(r)
    )
)
SELECT line_id, d, n, k, phi[k] AS pacf FROM solved
