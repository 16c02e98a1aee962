SELECT line_id, k AS lag, r AS acf, band, abs(r) > band AS significant FROM autocorrelations WHERE d = 0
