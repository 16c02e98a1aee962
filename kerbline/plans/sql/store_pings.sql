SELECT service_date, count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles, sum(delay)::BIGINT AS delay_sum,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM tidy_pings
WHERE ts IS NOT NULL
GROUP BY service_date
