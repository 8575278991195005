-- Every engine's colour under the current limits and under the proposed ones.
WITH lim AS (
  SELECT 'current' AS kind, reading_type, CAST(low AS DOUBLE) AS low, CAST(high AS DOUBLE) AS high FROM limits
  UNION ALL
  SELECT 'proposed', * FROM (VALUES ('voltage', CAST(280 AS DOUBLE), CAST(375 AS DOUBLE)),
    ('rotor_speed_rpm', 1000, 9000), ('thrust_newton', 50, 200), ('temperature_celsius', 8, 85))
),
ch AS (
  SELECT r.engine_id, l.kind, CASE WHEN min(r.value) <= l.low OR max(r.value) >= l.high THEN 2
         WHEN min(r.value) <= l.low * CAST(1.1 AS DOUBLE) OR max(r.value) >= l.high * CAST(0.9 AS DOUBLE) THEN 1
         ELSE 0 END AS sev
  FROM readings r JOIN lim l ON r.reading_type = l.reading_type
  WHERE r.value IS NOT NULL AND NOT isnan(r.value) AND r.timestamp >= TIMESTAMP '2024-03-08 00:00:00'
  GROUP BY r.engine_id, r.reading_type, l.kind, l.low, l.high
),
e AS (SELECT engine_id, max(sev) FILTER (kind = 'current') AS a, max(sev) FILTER (kind = 'proposed') AS b FROM ch GROUP BY engine_id)
SELECT engine_id, CASE a WHEN 2 THEN 'red' WHEN 1 THEN 'yellow' WHEN 0 THEN 'green' ELSE 'no_data' END AS status,
       CASE b WHEN 2 THEN 'red' WHEN 1 THEN 'yellow' WHEN 0 THEN 'green' ELSE 'no_data' END AS proposed_status
FROM e
