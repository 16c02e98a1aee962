SELECT line_id, service_date,
    max(avg_delay) FILTER (archive = 'series') AS series_delay,
    max(avg_delay) FILTER (archive = 'features') AS feature_delay,
    CASE
        WHEN feature_delay IS NULL THEN 'series_only'
        WHEN series_delay IS NULL THEN 'features_only'
        WHEN abs(series_delay - feature_delay) <= 0.000001 THEN 'agree'
        ELSE 'differ'
    END AS status
FROM dated_archives
WHERE line_id IS NOT NULL AND service_date IS NOT NULL AND avg_delay IS NOT NULL
GROUP BY line_id, service_date
