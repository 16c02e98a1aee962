-- The clean pings that have a journey and a time.
SELECT *
FROM tidy_pings
WHERE timeframe IS NOT NULL AND line_id IS NOT NULL AND vehicle_id IS NOT NULL AND vehicle_journey_id IS NOT NULL
    AND ts IS NOT NULL
