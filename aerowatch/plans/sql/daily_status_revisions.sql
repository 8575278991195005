-- Colour of each engine's day at midnight and in the end, with the arrival that settled it.
WITH r AS (
  SELECT r.engine_id, CAST(r.timestamp AS DATE) AS day, r.received_at,
         CASE WHEN r.value <= CAST(l.low AS DOUBLE) OR r.value >= CAST(l.high AS DOUBLE) THEN 2
              WHEN r.value <= CAST(l.low AS DOUBLE) * CAST(1.1 AS DOUBLE)
                OR r.value >= CAST(l.high AS DOUBLE) * CAST(0.9 AS DOUBLE) THEN 1 ELSE 0 END AS sev
  FROM readings r JOIN limits l ON r.reading_type = l.reading_type
  WHERE r.value IS NOT NULL AND NOT isnan(r.value)),
d AS (SELECT engine_id, day, max(sev) AS sev, max(sev) FILTER (received_at < CAST(day + 1 AS TIMESTAMP)) AS mid FROM r GROUP BY engine_id, day)
SELECT d.engine_id, d.day, CASE d.mid WHEN 2 THEN 'red' WHEN 1 THEN 'yellow' WHEN 0 THEN 'green' ELSE 'no_data' END AS midnight_status,
       CASE d.sev WHEN 2 THEN 'red' WHEN 1 THEN 'yellow' ELSE 'green' END AS status, min(r.received_at) AS settled_at
FROM d JOIN r ON r.engine_id = d.engine_id AND r.day = d.day AND r.sev = d.sev GROUP BY d.engine_id, d.day, d.mid, d.sev
