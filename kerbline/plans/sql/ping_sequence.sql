SELECT line_id, stop_id, service_date, ts, vehicle_id, at_stop, delay, position FROM stop_sequence
