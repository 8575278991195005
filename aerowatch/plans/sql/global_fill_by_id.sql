-- Reading-grain rows filled forward then backward in id order across all engines.
WITH p AS (SELECT id, engine_id, timestamp, failure,
       CASE WHEN reading_type = 'voltage' THEN value END AS voltage,
       CASE WHEN reading_type = 'rotor_speed_rpm' THEN value END AS rotor_speed_rpm,
       CASE WHEN reading_type = 'thrust_newton' THEN value END AS thrust_newton,
       CASE WHEN reading_type = 'temperature_celsius' THEN value END AS temperature_celsius
FROM labelled_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND failure IS NOT NULL
  AND reading_type IN ('voltage', 'rotor_speed_rpm', 'thrust_newton', 'temperature_celsius')
),
ff AS (
  SELECT id, engine_id, timestamp, failure,
         last_value(voltage IGNORE NULLS) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS voltage,
         last_value(rotor_speed_rpm IGNORE NULLS) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rotor_speed_rpm,
         last_value(thrust_newton IGNORE NULLS) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS thrust_newton,
         last_value(temperature_celsius IGNORE NULLS) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature_celsius
  FROM p)
SELECT id, engine_id, timestamp, failure,
       first_value(voltage IGNORE NULLS) OVER (ORDER BY id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS voltage,
       first_value(rotor_speed_rpm IGNORE NULLS) OVER (ORDER BY id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rotor_speed_rpm,
       first_value(thrust_newton IGNORE NULLS) OVER (ORDER BY id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS thrust_newton,
       first_value(temperature_celsius IGNORE NULLS) OVER (ORDER BY id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temperature_celsius
FROM ff
