-- First crossing of each channel limit per engine and the number of crossings.
WITH lim AS (SELECT reading_type, CAST(low AS DOUBLE) AS low, CAST(high AS DOUBLE) AS high, check_order FROM limits),
d AS (SELECT * FROM (
    SELECT id, engine_id, reading_type, timestamp, value, received_at, row_number() OVER (PARTITION BY id ORDER BY received_at DESC , engine_id DESC NULLS LAST, reading_type DESC NULLS LAST, timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM readings WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1),
b AS (
  SELECT d.engine_id, d.reading_type, d.timestamp, d.value,
         CASE WHEN d.value <= l.low THEN 'low' ELSE 'high' END AS side
  FROM d JOIN lim l ON d.reading_type = l.reading_type
  WHERE d.value <= l.low OR d.value >= l.high
),
f AS (SELECT engine_id, reading_type, side, min(timestamp) AS first_ts, count(*) AS n_breaches FROM b GROUP BY ALL)
SELECT f.engine_id, f.reading_type, f.side, f.first_ts,
       (SELECT CASE WHEN f.side = 'low' THEN min(b.value) ELSE max(b.value) END FROM b
        WHERE b.engine_id = f.engine_id AND b.reading_type = f.reading_type AND b.side = f.side
          AND b.timestamp = f.first_ts) AS first_value,
       f.n_breaches
FROM f
