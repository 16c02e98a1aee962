SELECT 'daily_line_avg_delay' AS report, count(*) AS row_count FROM measured_days
UNION ALL
SELECT 'busy_lines', count(DISTINCT (line_id, service_date)) FROM stop_sequence
UNION ALL
SELECT 'congestion_times', coalesce(sum(congestions), 0)::BIGINT FROM measured_days
UNION ALL
SELECT 'stop_reaching_delay', count(DISTINCT (line_id, stop_id, service_date)) FROM mixed_departures
UNION ALL
SELECT unnest(['operator_influence', 'operator_latency']), count(*) FROM (SELECT DISTINCT operator FROM tidy_pings)
