-- Keys, the four features in channel order, then the label.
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
)
SELECT engine_id, timestamp, voltage, rotor_speed_rpm, thrust_newton, temperature_celsius, failure FROM p
