-- The clean, typed pings.
SELECT * EXCLUDE (written)
FROM (SELECT DISTINCT * EXCLUDE (file_name) FROM loose_pings WHERE NOT list_contains(written, 'null'))
