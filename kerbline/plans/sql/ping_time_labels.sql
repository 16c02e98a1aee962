SELECT DISTINCT written[1] AS ts_text, ts,
    strftime(ts, '%a %b') || lpad(day(ts)::VARCHAR, 3, ' ') || strftime(ts, ' %H:%M:%S %Y') AS full_label,
    full_label[1:3] AS day_label, full_label[5:10] AS date_label
FROM loose_pings
WHERE written[1] IS NOT NULL
