-- Level and spread of each model feature in the labelled readings and in the monitoring readings.
WITH o AS (
  SELECT reading_type, count(*) AS old_n, avg(value) AS old_mean, stddev_pop(value) AS old_stddev, min(value) < max(value) AS varies
  FROM labelled_readings WHERE failure IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY reading_type
),
n AS (
  SELECT reading_type, count(*) AS new_n, avg(value) AS new_mean, stddev_pop(value) AS new_stddev
  FROM (SELECT DISTINCT id, engine_id, timestamp, reading_type, value FROM readings
        WHERE value IS NOT NULL AND NOT isnan(value))
  GROUP BY reading_type
)
SELECT reading_type, old_n, old_mean, old_stddev, new_n, new_mean, new_stddev,
       CASE WHEN varies THEN (new_mean - old_mean) / old_stddev END AS shift
FROM o JOIN n USING (reading_type)
WHERE reading_type IN ('voltage', 'rotor_speed_rpm', 'thrust_newton', 'temperature_celsius')
