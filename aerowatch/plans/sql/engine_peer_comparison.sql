-- Engines' mean readings (latest copy of each id) against those of all engines of the same type.
WITH d AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, engine_id DESC NULLS LAST,
             reading_type DESC NULLS LAST, value DESC NULLS LAST) = 1),
m AS (SELECT d.engine_id, d.reading_type, e.engine_model, avg(d.value) AS avg_value FROM d JOIN engines e ON d.engine_id = e.engine_id
      WHERE d.value IS NOT NULL AND NOT isnan(d.value) GROUP BY ALL),
p AS (SELECT engine_model, reading_type, count(*) AS n_engines, avg(avg_value) AS model_avg, stddev_pop(avg_value) AS model_stddev,
             min(avg_value) < max(avg_value) AS differ FROM m GROUP BY ALL)
SELECT m.engine_id, m.reading_type, m.engine_model, m.avg_value, p.n_engines, p.model_avg, p.model_stddev,
       CASE WHEN p.differ THEN (m.avg_value - p.model_avg) / p.model_stddev END AS deviation
FROM m JOIN p ON m.engine_model = p.engine_model AND m.reading_type = p.reading_type
