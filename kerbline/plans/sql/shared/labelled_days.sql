-- One complete example per line and day.
SELECT line_id, service_date, congestions, stops, avg_delay
FROM dated_archives
WHERE archive = 'features' AND line_id IS NOT NULL AND service_date IS NOT NULL
    AND avg_delay IS NOT NULL AND congestions IS NOT NULL AND stops IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id, service_date ORDER BY avg_delay DESC, congestions DESC, stops DESC) = 1
