SELECT * EXCLUDE (raw_text, marked) FROM file_records
