SELECT * EXCLUDE (file_name) FROM text_pings WHERE operator = 'RD'
