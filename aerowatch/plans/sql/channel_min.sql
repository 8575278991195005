-- Lowest usable reading per engine and channel.
SELECT engine_id, reading_type, min(value) AS min_value FROM readings
WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY engine_id, reading_type
