SELECT line_id, stop_id, vehicle_id, ts, service_date, delay, next_ts FROM own_departures
