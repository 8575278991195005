-- Fleet status from the readings taken within one period, both ends included.
WITH ext AS (
  SELECT r.engine_id, r.reading_type, min(r.value) AS lo, max(r.value) AS hi,
         any_value(CAST(l.low AS DOUBLE)) AS low, any_value(CAST(l.high AS DOUBLE)) AS high
  FROM readings r JOIN limits l ON r.reading_type = l.reading_type
  WHERE r.value IS NOT NULL AND NOT isnan(r.value)
    AND r.timestamp BETWEEN TIMESTAMP '2024-03-12 18:00:00' AND TIMESTAMP '2024-03-14 06:00:00'
  GROUP BY r.engine_id, r.reading_type
),
eng AS (
  SELECT engine_id, count(*) AS n,
         max(CASE WHEN lo <= low OR hi >= high THEN 2
                  WHEN lo <= low * CAST(1.1 AS DOUBLE) OR hi >= high * CAST(0.9 AS DOUBLE) THEN 1 ELSE 0 END) AS sev
  FROM ext GROUP BY engine_id
)
SELECT coalesce(e.engine_id, ro.engine_id) AS engine_id,
       CASE e.sev WHEN 2 THEN 'red' WHEN 1 THEN 'yellow' WHEN 0 THEN 'green' ELSE 'no_data' END AS status,
       CAST(coalesce(e.n, 0) AS INTEGER) AS channels_seen
FROM (SELECT DISTINCT engine_id FROM engines WHERE engine_id IS NOT NULL) ro
FULL OUTER JOIN eng e ON ro.engine_id = e.engine_id
