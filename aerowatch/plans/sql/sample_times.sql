-- Distinct times each engine reported since the start time, with the distinct ids then.
SELECT engine_id, timestamp, count(DISTINCT id) AS n_rows FROM readings
WHERE timestamp >= TIMESTAMP '2024-03-08 00:00:00' GROUP BY engine_id, timestamp
