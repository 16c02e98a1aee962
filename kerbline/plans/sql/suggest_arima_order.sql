SELECT line_id, d, n::INT AS n, max(if(pacf * pacf > 3.8416 / n, k, 0)) AS p, max(if(abs(r) > band, k, 0)) AS q
FROM autocorrelations JOIN partial_autocorrelations USING (line_id, d, n, k)
WHERE n >= 10 AND k <= 4
GROUP BY ALL
