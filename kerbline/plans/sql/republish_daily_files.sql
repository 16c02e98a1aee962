SELECT strftime(ts, 'pings.%Y%m%d.csv') AS file_name,
    row_number() OVER (PARTITION BY ts::DATE ORDER BY ts, raw_text) AS row_no, raw_text
FROM (SELECT DISTINCT ts, raw_text FROM read_records WHERE field_count = 15 AND NOT marked AND ts IS NOT NULL)
