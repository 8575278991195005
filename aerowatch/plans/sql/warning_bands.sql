-- Warning edges ten percent inside each limit, and whether green is possible.
WITH lim AS (SELECT reading_type, CAST(low AS DOUBLE) AS low, CAST(high AS DOUBLE) AS high, check_order FROM limits)
SELECT reading_type, low, high, low * CAST(1.1 AS DOUBLE) AS warn_low, high * CAST(0.9 AS DOUBLE) AS warn_high,
       low * CAST(1.1 AS DOUBLE) < high * CAST(0.9 AS DOUBLE) AS green_possible
FROM lim
