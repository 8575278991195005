-- Count, extremes and mean per engine, channel and hour, each usable id once.
WITH d AS (SELECT * FROM (
    SELECT id, engine_id, reading_type, value, timestamp, received_at, row_number() OVER (PARTITION BY id ORDER BY received_at DESC , engine_id DESC NULLS LAST, reading_type DESC NULLS LAST, value DESC NULLS LAST, timestamp DESC NULLS LAST) AS rn
    FROM readings WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1)
SELECT engine_id, reading_type, date_trunc('hour', timestamp) AS hour, count(*) AS n,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM d GROUP BY ALL
