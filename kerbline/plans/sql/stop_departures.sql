SELECT line_id, stop_id, ts, vehicle_id, service_date, delay FROM mixed_departures
