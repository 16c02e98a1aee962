SELECT *, count(*) OVER (PARTITION BY field) AS levels
FROM (SELECT 'operator' AS field, operator AS level FROM text_pings UNION SELECT 'direction', direction FROM text_pings)
