-- Unbroken stretches in which an engine's channel stayed on or beyond a limit: gaps and islands over its distinct times.
WITH t AS (
  SELECT r.engine_id, r.reading_type, r.timestamp, min(r.value) AS lo, max(r.value) AS hi,
         min(r.value) <= any_value(CAST(l.low AS DOUBLE)) AS below, max(r.value) >= any_value(CAST(l.high AS DOUBLE)) AS above
  FROM readings r JOIN limits l ON r.reading_type = l.reading_type
  WHERE r.value IS NOT NULL AND NOT isnan(r.value) AND r.engine_id IS NOT NULL AND r.timestamp IS NOT NULL
  GROUP BY r.engine_id, r.reading_type, r.timestamp
),
s AS (
  SELECT engine_id, reading_type, 'low' AS side, timestamp, below AS breached, lo AS v FROM t
  UNION ALL SELECT engine_id, reading_type, 'high', timestamp, above, hi FROM t
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY engine_id, reading_type, side ORDER BY timestamp)
          - row_number() OVER (PARTITION BY engine_id, reading_type, side, breached ORDER BY timestamp) AS run
  FROM s
)
SELECT engine_id, reading_type, side, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS n_times,
       CASE side WHEN 'low' THEN min(v) ELSE max(v) END AS peak
FROM n WHERE breached GROUP BY engine_id, reading_type, side, run
