SELECT line_id, service_date, position, avg_delay, if(position <= 22, 'train', 'test') AS subset FROM series_points
