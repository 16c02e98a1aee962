SELECT line_id, k AS lag, pacf, 1.96 / sqrt(n) AS band, abs(pacf) > band AS significant
FROM partial_autocorrelations
WHERE d = 0
