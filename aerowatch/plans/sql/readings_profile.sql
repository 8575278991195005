-- Count, mean, sample deviation and extremes per column, channels pooled.
WITH v AS (SELECT CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END AS v FROM readings)
SELECT 'id' AS column_name, count(id) AS n, avg(id) AS mean, stddev_samp(id) AS stddev,
       CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value FROM readings
UNION ALL
SELECT 'engine_id', count(engine_id), NULL, NULL, min(engine_id), max(engine_id) FROM readings
UNION ALL
SELECT 'reading_type', count(reading_type), NULL, NULL, min(reading_type), max(reading_type) FROM readings
UNION ALL
SELECT 'value', count(v), avg(v), stddev_samp(v), CAST(min(v) AS VARCHAR), CAST(max(v) AS VARCHAR) FROM v
UNION ALL
SELECT 'source_file', count(source_file), NULL, NULL, min(source_file), max(source_file) FROM readings
