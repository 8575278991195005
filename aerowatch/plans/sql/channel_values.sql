-- Temperature readings with their keys.
SELECT id, engine_id, timestamp, value FROM readings WHERE reading_type = 'temperature_celsius'
