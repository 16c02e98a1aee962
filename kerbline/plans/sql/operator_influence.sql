SELECT operator, count(DISTINCT vehicle_id) AS vehicles FROM tidy_pings GROUP BY operator
