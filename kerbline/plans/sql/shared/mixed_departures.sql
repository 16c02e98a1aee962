-- Departures, with the pings of all vehicles at a stop in one sequence.
SELECT a.*
FROM stop_sequence AS a JOIN stop_sequence AS b USING (service_date, line_id, stop_id)
WHERE b.position = a.position + 1 AND a.at_stop = 1 AND b.at_stop = 0
