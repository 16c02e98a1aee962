SELECT * FROM tidy_pings WHERE ts IS NOT NULL AND line_id = 747
