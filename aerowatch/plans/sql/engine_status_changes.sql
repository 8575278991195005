-- Days on which an engine's daily colour differs from its previous reporting day.
WITH lim AS (SELECT reading_type, CAST(low AS DOUBLE) AS low, CAST(high AS DOUBLE) AS high, check_order FROM limits),
ext AS (
  SELECT r.engine_id, CAST(r.timestamp AS DATE) AS day, r.reading_type, min(r.value) AS min_value,
         max(r.value) AS max_value, any_value(l.low) AS low, any_value(l.high) AS high
  FROM readings r JOIN lim l ON r.reading_type = l.reading_type
  WHERE r.value IS NOT NULL AND NOT isnan(r.value)
  GROUP BY ALL
),
ch AS (SELECT engine_id, day, CASE WHEN min_value <= low OR max_value >= high THEN 2
            WHEN min_value <= low * CAST(1.1 AS DOUBLE) OR max_value >= high * CAST(0.9 AS DOUBLE) THEN 1
            ELSE 0 END AS sev FROM ext),
daily AS (SELECT engine_id, day, CASE max(sev) WHEN 2 THEN 'red' WHEN 1 THEN 'yellow' WHEN 0 THEN 'green' ELSE 'no_data' END AS status, CAST(count(*) AS INTEGER) AS channels_seen
FROM ch GROUP BY engine_id, day),
l AS (SELECT engine_id, day, lag(status) OVER (PARTITION BY engine_id ORDER BY day) AS previous_status, status FROM daily)
SELECT engine_id, day, previous_status, status FROM l
WHERE previous_status IS NOT NULL AND previous_status <> status
