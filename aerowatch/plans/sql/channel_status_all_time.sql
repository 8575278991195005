-- Channel colours over the whole span with the share of breaching readings; each id once.
WITH lim AS (SELECT reading_type, CAST(low AS DOUBLE) AS low, CAST(high AS DOUBLE) AS high, check_order FROM limits),
d AS (SELECT * FROM (
    SELECT id, engine_id, reading_type, value, received_at, row_number() OVER (PARTITION BY id ORDER BY received_at DESC , engine_id DESC NULLS LAST, reading_type DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM readings WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1),
ext AS (
  SELECT d.engine_id, d.reading_type, min(d.value) AS min_value, max(d.value) AS max_value,
         any_value(l.low) AS low, any_value(l.high) AS high, count(*) AS n,
         count(*) FILTER (WHERE d.value <= l.low OR d.value >= l.high) AS n_breach
  FROM d JOIN lim l ON d.reading_type = l.reading_type
  GROUP BY ALL
)
SELECT engine_id, reading_type, min_value, max_value, CASE CASE WHEN min_value <= low OR max_value >= high THEN 2
            WHEN min_value <= low * CAST(1.1 AS DOUBLE) OR max_value >= high * CAST(0.9 AS DOUBLE) THEN 1
            ELSE 0 END WHEN 2 THEN 'red' WHEN 1 THEN 'yellow' WHEN 0 THEN 'green' ELSE 'no_data' END AS status, n, n_breach / n AS breach_share
FROM ext
