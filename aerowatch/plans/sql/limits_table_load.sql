-- Typed limits table.
SELECT reading_type, CAST(low AS DOUBLE) AS low, CAST(high AS DOUBLE) AS high, check_order FROM limits
