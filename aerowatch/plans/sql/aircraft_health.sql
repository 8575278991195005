-- Worst engine colour per aircraft.
WITH lim AS (SELECT reading_type, CAST(low AS DOUBLE) AS low, CAST(high AS DOUBLE) AS high, check_order FROM limits),
ext AS (
  SELECT r.engine_id, r.reading_type, min(r.value) AS min_value, max(r.value) AS max_value,
         any_value(l.low) AS low, any_value(l.high) AS high, any_value(l.check_order) AS check_order
  FROM readings r JOIN lim l ON r.reading_type = l.reading_type
  WHERE r.value IS NOT NULL AND NOT isnan(r.value) AND r.timestamp >= TIMESTAMP '2024-03-08 00:00:00'
  GROUP BY ALL
),
ch AS (SELECT engine_id, CASE WHEN min_value <= low OR max_value >= high THEN 2
            WHEN min_value <= low * CAST(1.1 AS DOUBLE) OR max_value >= high * CAST(0.9 AS DOUBLE) THEN 1
            ELSE 0 END AS sev FROM ext),
eng AS (SELECT engine_id, max(sev) AS sev FROM ch GROUP BY engine_id),
fleet AS (
  SELECT coalesce(e.engine_id, ro.engine_id) AS engine_id, coalesce(e.sev, -1) AS sev,
         CASE e.sev WHEN 2 THEN 'red' WHEN 1 THEN 'yellow' WHEN 0 THEN 'green' ELSE 'no_data' END AS status
  FROM (SELECT DISTINCT engine_id FROM engines WHERE engine_id IS NOT NULL) ro
  FULL OUTER JOIN eng e ON ro.engine_id = e.engine_id
),
j AS (SELECT g.aircraft_id, coalesce(f.sev, -1) AS sev
      FROM (SELECT engine_id, any_value(aircraft_id) AS aircraft_id FROM engines GROUP BY engine_id) g
      LEFT JOIN fleet f ON f.engine_id = g.engine_id)
SELECT aircraft_id, CASE max(sev) WHEN 2 THEN 'red' WHEN 1 THEN 'yellow' WHEN 0 THEN 'green' ELSE 'no_data' END AS status, count(*) AS n_engines,
       count(*) FILTER (WHERE sev = 2) AS n_red, count(*) FILTER (WHERE sev = 1) AS n_yellow,
       count(*) FILTER (WHERE sev = 0) AS n_green, count(*) FILTER (WHERE sev = -1) AS n_no_data
FROM j GROUP BY aircraft_id
