WITH trends AS (
    SELECT own.line_id, own.service_date, own.avg_delay, dayofweek(own.service_date) AS weekday,
        CASE WHEN count(*) = 7 THEN avg(near.avg_delay) END AS trend
    FROM series_points AS own
    JOIN series_points AS near ON own.line_id = near.line_id AND abs(own.service_date - near.service_date) <= 3
    GROUP BY ALL
),
effects AS (SELECT line_id, weekday, avg(avg_delay - trend) AS effect FROM trends WHERE trend IS NOT NULL GROUP BY ALL),
seasons AS (
    SELECT line_id, weekday, effect - avg(effect) OVER line AS seasonal
    FROM effects
    WINDOW line AS (PARTITION BY line_id)
    QUALIFY count(*) OVER line = 7
)
SELECT line_id, service_date, avg_delay, trend, seasonal, avg_delay - trend - seasonal AS residual
FROM trends LEFT JOIN seasons USING (line_id, weekday)
