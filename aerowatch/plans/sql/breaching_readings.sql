-- Every distinct reading on or beyond its channel's limits.
WITH lim AS (SELECT reading_type, CAST(low AS DOUBLE) AS low, CAST(high AS DOUBLE) AS high, check_order FROM limits),
d AS (SELECT * FROM (
    SELECT id, engine_id, reading_type, timestamp, value, received_at, row_number() OVER (PARTITION BY id ORDER BY received_at DESC , engine_id DESC NULLS LAST, reading_type DESC NULLS LAST, timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM readings WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1)
SELECT d.id, d.engine_id, d.reading_type, d.timestamp, d.value,
       CASE WHEN d.value <= l.low THEN 'low' ELSE 'high' END AS side,
       CASE WHEN d.value <= l.low THEN l.low ELSE l.high END AS threshold
FROM d JOIN lim l ON d.reading_type = l.reading_type
WHERE d.value <= l.low OR d.value >= l.high
