-- Forward-filled snapshots, remaining gaps filled from the nearest later value.
WITH p AS (
  SELECT engine_id, timestamp, CAST(max(failure) AS INTEGER) AS failure,
         avg(value) FILTER (WHERE reading_type = 'voltage') AS voltage,
         avg(value) FILTER (WHERE reading_type = 'rotor_speed_rpm') AS rotor_speed_rpm,
         avg(value) FILTER (WHERE reading_type = 'thrust_newton') AS thrust_newton,
         avg(value) FILTER (WHERE reading_type = 'temperature_celsius') AS temperature_celsius
  FROM labelled_readings
  WHERE value IS NOT NULL AND NOT isnan(value) AND failure IS NOT NULL
    AND reading_type IN ('voltage', 'rotor_speed_rpm', 'thrust_newton', 'temperature_celsius')
  GROUP BY engine_id, timestamp
),
ff AS (
  SELECT engine_id, timestamp, failure,
         last_value(voltage IGNORE NULLS) OVER w AS voltage,
         last_value(rotor_speed_rpm IGNORE NULLS) OVER w AS rotor_speed_rpm,
         last_value(thrust_newton IGNORE NULLS) OVER w AS thrust_newton,
         last_value(temperature_celsius IGNORE NULLS) OVER w AS temperature_celsius
  FROM p WINDOW w AS (PARTITION BY engine_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
bf AS (
  SELECT engine_id, timestamp, failure,
         first_value(voltage IGNORE NULLS) OVER w AS voltage,
         first_value(rotor_speed_rpm IGNORE NULLS) OVER w AS rotor_speed_rpm,
         first_value(thrust_newton IGNORE NULLS) OVER w AS thrust_newton,
         first_value(temperature_celsius IGNORE NULLS) OVER w AS temperature_celsius
  FROM ff WINDOW w AS (PARTITION BY engine_id ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT * FROM bf
