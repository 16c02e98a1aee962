SELECT * FROM measured_days
