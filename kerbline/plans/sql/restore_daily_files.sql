SELECT file_name, raw_text FROM ping_files
