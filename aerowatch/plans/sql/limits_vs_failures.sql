-- Labelled snapshots counted by their failure label and the worst colour of their own values.
WITH s AS (
  SELECT r.engine_id, r.timestamp, max(r.failure) AS failure,
         max(CASE WHEN r.value <= CAST(l.low AS DOUBLE) OR r.value >= CAST(l.high AS DOUBLE) THEN 2
                  WHEN r.value <= CAST(l.low AS DOUBLE) * CAST(1.1 AS DOUBLE)
                    OR r.value >= CAST(l.high AS DOUBLE) * CAST(0.9 AS DOUBLE) THEN 1 ELSE 0 END) AS sev
  FROM labelled_readings r JOIN limits l ON r.reading_type = l.reading_type
  WHERE r.value IS NOT NULL AND NOT isnan(r.value) AND r.failure IS NOT NULL
  GROUP BY r.engine_id, r.timestamp
)
SELECT failure, CASE sev WHEN 2 THEN 'red' WHEN 1 THEN 'yellow' ELSE 'green' END AS status, count(*) AS n_snapshots
FROM s GROUP BY failure, sev
