SELECT line_id, step::INT AS step, last_date + step::INT AS forecast_date, len(y)::INT AS points,
    y[-1] + step * (y[-1] - y[1]) / (len(y) - 1) AS forecast
FROM (
    SELECT line_id, max(service_date) AS last_date, list(avg_delay ORDER BY service_date) AS y
    FROM measured_days
    WHERE avg_delay IS NOT NULL
    GROUP BY line_id
), range(1, 10) AS steps (step)
WHERE len(y) >= 2
