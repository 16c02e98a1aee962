SELECT stop_id, count(*) AS standing_pings, sum(count(*)) OVER ()::BIGINT AS total
FROM loose_pings
WHERE at_stop = 1 AND stop_id IS NOT NULL
GROUP BY stop_id
QUALIFY standing_pings >= 0.0015 * total
