-- Distinct readings no health check can use, with the first failed check.
WITH d AS (SELECT DISTINCT * FROM readings),
q AS (
  SELECT id, received_at, engine_id, reading_type, source_file,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN isnan(value) THEN 'nan_value'
              WHEN engine_id IS NULL OR engine_id NOT IN (SELECT engine_id FROM engines WHERE engine_id IS NOT NULL)
                THEN 'unknown_engine' END AS reason
  FROM d)
SELECT * FROM q WHERE reason IS NOT NULL
