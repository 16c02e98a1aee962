WITH kept AS (SELECT * FROM tidy_pings WHERE ts IS NOT NULL AND line_id IS NOT NULL AND delay IS NOT NULL),
served AS (SELECT DISTINCT line_id, stop_id FROM kept),
daily AS (SELECT line_id, service_date, avg(delay) AS delay FROM kept GROUP BY ALL),
meetings AS (
    SELECT a.line_id AS line_a, b.line_id AS line_b, count(*) AS shared_stops
    FROM served AS a JOIN served AS b USING (stop_id)
    WHERE a.line_id < b.line_id
    GROUP BY ALL
),
together AS (
    SELECT a.line_id AS line_a, b.line_id AS line_b, count(*) AS days,
        CASE WHEN count(*) >= 3 AND count(DISTINCT a.delay) > 1 AND count(DISTINCT b.delay) > 1
            THEN corr(a.delay, b.delay) END AS correlation
    FROM daily AS a JOIN daily AS b USING (service_date)
    GROUP BY ALL
)
SELECT line_a, line_b, shared_stops, coalesce(days, 0) AS days, correlation
FROM meetings LEFT JOIN together USING (line_a, line_b)
