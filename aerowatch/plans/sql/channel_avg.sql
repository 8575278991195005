-- Mean usable reading per engine and channel, each id once.
WITH d AS (SELECT * FROM (
    SELECT id, engine_id, reading_type, value, received_at, row_number() OVER (PARTITION BY id ORDER BY received_at DESC , engine_id DESC NULLS LAST, reading_type DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM readings WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1)
SELECT engine_id, reading_type, avg(value) AS avg_value FROM d GROUP BY engine_id, reading_type
