SELECT * FROM tidy_pings
