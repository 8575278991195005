-- Readings, late readings and the largest first-arrival delay per engine and day.
WITH f AS (
  SELECT * FROM (
    SELECT id, engine_id, timestamp, received_at,
           row_number() OVER (PARTITION BY id ORDER BY received_at ASC, engine_id ASC NULLS LAST, timestamp ASC NULLS LAST) AS rn
    FROM readings) WHERE rn = 1)
SELECT engine_id, CAST(timestamp AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE received_at > timestamp + INTERVAL 1 HOUR) AS n_late,
       max(date_diff('second', timestamp, received_at)) AS max_delay_seconds
FROM f GROUP BY ALL
