-- Readings, mean and least-squares slope per hour for every engine, channel and day; each usable id once.
WITH d AS (SELECT * FROM (
    SELECT id, engine_id, reading_type, timestamp, value, received_at,
           row_number() OVER (PARTITION BY id ORDER BY received_at DESC, engine_id DESC NULLS LAST,
                              reading_type DESC NULLS LAST, timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM readings WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1)
SELECT engine_id, reading_type, CAST(timestamp AS DATE) AS day, count(*) AS n, avg(value) AS mean_value,
       regr_slope(value, date_diff('second', CAST(CAST(timestamp AS DATE) AS TIMESTAMP), timestamp) / 3600.0) AS slope_per_hour
FROM d GROUP BY ALL
