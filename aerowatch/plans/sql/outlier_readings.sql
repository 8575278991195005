-- Readings at least four population deviations from their engine and channel's mean; each usable id once.
WITH d AS (SELECT * FROM (
    SELECT id, engine_id, reading_type, timestamp, value, received_at,
           row_number() OVER (PARTITION BY id ORDER BY received_at DESC, engine_id DESC NULLS LAST,
                              reading_type DESC NULLS LAST, timestamp DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM readings WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1),
s AS (SELECT engine_id, reading_type, avg(value) AS mean_value, stddev_pop(value) AS sd FROM d GROUP BY ALL)
SELECT d.id, d.engine_id, d.reading_type, d.timestamp, d.value, s.mean_value, (d.value - s.mean_value) / s.sd AS z_score
FROM d JOIN s USING (engine_id, reading_type)
WHERE s.sd > 0 AND abs((d.value - s.mean_value) / s.sd) >= 4
