SELECT operator, avg(delay) AS avg_delay FROM tidy_pings GROUP BY operator
