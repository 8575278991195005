-- Labelled failures with the first breach of a limit during each: gaps and islands over an engine's distinct times.
WITH t AS (
  SELECT r.engine_id, r.timestamp, max(r.failure) = 1 AS failed,
         bool_or(coalesce(NOT isnan(r.value) AND (r.value <= CAST(l.low AS DOUBLE) OR r.value >= CAST(l.high AS DOUBLE)), false)) AS breached
  FROM labelled_readings r LEFT JOIN limits l ON r.reading_type = l.reading_type
  WHERE r.failure IS NOT NULL AND r.engine_id IS NOT NULL AND r.timestamp IS NOT NULL
  GROUP BY r.engine_id, r.timestamp
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY engine_id ORDER BY timestamp)
          - row_number() OVER (PARTITION BY engine_id, failed ORDER BY timestamp) AS run
  FROM t
),
f AS (
  SELECT engine_id, min(timestamp) AS failure_start, max(timestamp) AS failure_end,
         min(timestamp) FILTER (breached) AS alert_ts
  FROM n WHERE failed GROUP BY engine_id, run
)
SELECT *, CAST(floor(epoch(alert_ts - failure_start)) AS BIGINT) AS delay_seconds FROM f
