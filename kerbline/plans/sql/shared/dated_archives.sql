-- The rows of both archives, with finite delays only and with first_seen read as a time.
SELECT archive, line_id, congestions, stops, CASE WHEN isfinite(avg_delay) THEN avg_delay END AS avg_delay,
    CASE WHEN NOT ends_with(first_seen, '0000') AND regexp_full_match(
        first_seen,
        '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) +(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +[0-9]{1,2}'
        || ' +([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] +[0-9]{4}'
    ) THEN try_strptime(regexp_replace(first_seen, ' +', ' ', 'g')[5:], '%b %-d %H:%M:%S %Y') END AS first_ts,
    first_ts::DATE AS service_date
FROM (
    SELECT 'series' AS archive, * FROM delay_series
    UNION ALL BY NAME
    SELECT 'features' AS archive, * FROM line_features
)
