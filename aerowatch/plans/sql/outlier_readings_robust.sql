-- Readings at least four scaled median absolute deviations from their engine and channel's median; each id's latest copy.
WITH d AS (SELECT * FROM (
    SELECT id, engine_id, reading_type, timestamp, value,
           row_number() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, engine_id DESC NULLS LAST,
                              reading_type DESC NULLS LAST, timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM readings) WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value)),
m AS (SELECT engine_id, reading_type, median(value) AS median FROM d GROUP BY ALL),
a AS (SELECT engine_id, reading_type, any_value(m.median) AS median, median(abs(d.value - m.median)) AS mad
      FROM d JOIN m USING (engine_id, reading_type) GROUP BY engine_id, reading_type)
SELECT d.id, d.engine_id, d.reading_type, d.timestamp, d.value, a.median, a.mad
FROM d JOIN a USING (engine_id, reading_type)
WHERE d.value <> a.median AND abs(d.value - a.median) >= CAST(4 AS DOUBLE) * CAST(1.4826 AS DOUBLE) * a.mad
