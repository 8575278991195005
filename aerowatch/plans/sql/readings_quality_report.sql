-- Quality counts per delivery file.
SELECT r.source_file, count(*) AS n_rows, count(DISTINCT r.id) AS n_ids, count(*) - count(DISTINCT r.id) AS n_repeated,
       count(*) FILTER (WHERE r.value IS NULL) AS n_null_value,
       count(*) FILTER (WHERE isnan(r.value)) AS n_nan_value,
       count(*) FILTER (WHERE r.reading_type NOT IN (SELECT reading_type FROM limits WHERE reading_type IS NOT NULL)
                        OR r.reading_type IS NULL) AS n_no_limits,
       count(*) FILTER (WHERE r.engine_id NOT IN (SELECT engine_id FROM engines WHERE engine_id IS NOT NULL)
                        OR r.engine_id IS NULL) AS n_unknown_engine,
       count(*) FILTER (WHERE r.received_at > r.timestamp + INTERVAL 1 HOUR) AS n_late
FROM readings r GROUP BY r.source_file
