SELECT DISTINCT * EXCLUDE (file_name) FROM text_pings WHERE COLUMNS(* EXCLUDE (file_name)) IS DISTINCT FROM 'null'
