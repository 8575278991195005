-- Numbered, time-ordered points per engine and channel; each usable id once.
WITH d AS (SELECT * FROM (
    SELECT id, engine_id, reading_type, timestamp, value, received_at, row_number() OVER (PARTITION BY id ORDER BY received_at DESC , engine_id DESC NULLS LAST, reading_type DESC NULLS LAST, timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM readings WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1)
SELECT engine_id, reading_type,
       row_number() OVER (PARTITION BY engine_id, reading_type ORDER BY timestamp, id) AS point_no,
       timestamp, id, value
FROM d
