-- Longest stretch of one unchanging value per engine and channel; times with differing values end a stretch.
WITH t AS (SELECT engine_id, reading_type, timestamp, min(value) AS lo, max(value) AS hi FROM readings
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
s AS (SELECT *, CASE WHEN lo = hi AND lag(lo) OVER w = lo AND lag(hi) OVER w = lo THEN 0 ELSE 1 END AS starts
      FROM t WINDOW w AS (PARTITION BY engine_id, reading_type ORDER BY timestamp)),
g AS (SELECT *, sum(starts) OVER (PARTITION BY engine_id, reading_type ORDER BY timestamp) AS run FROM s),
r AS (SELECT engine_id, reading_type, min(lo) AS value, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS n_times
      FROM g WHERE lo = hi GROUP BY engine_id, reading_type, run)
SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY engine_id, reading_type ORDER BY n_times DESC, start_ts) = 1
