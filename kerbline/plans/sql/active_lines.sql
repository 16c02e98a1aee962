SELECT DISTINCT line_id FROM text_pings
