SELECT service_date, row_number() OVER (PARTITION BY service_date ORDER BY count(*) DESC, line_id)::INT AS position,
    line_id, count(*) AS departures, count(DISTINCT vehicle_id) AS vehicles
FROM own_departures
GROUP BY service_date, line_id
QUALIFY position <= 10
