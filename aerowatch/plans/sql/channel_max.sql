-- Highest usable reading per engine and channel.
SELECT engine_id, reading_type, max(value) AS max_value FROM readings
WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY engine_id, reading_type
