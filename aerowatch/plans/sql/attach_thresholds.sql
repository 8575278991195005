-- Every reading of a limited channel with its limits.
WITH lim AS (SELECT reading_type, CAST(low AS DOUBLE) AS low, CAST(high AS DOUBLE) AS high, check_order FROM limits)
SELECT r.id, r.engine_id, r.reading_type, r.timestamp, r.value, l.low, l.high, l.check_order
FROM readings r JOIN lim l ON r.reading_type = l.reading_type
