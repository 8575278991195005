-- Stored readings of engine_1 and engine_2 at or after the start time.
SELECT id, timestamp, engine_id, reading_type, value, source_file, received_at
FROM readings WHERE engine_id IN ('engine_1', 'engine_2') AND timestamp >= TIMESTAMP '2024-03-08 00:00:00'
