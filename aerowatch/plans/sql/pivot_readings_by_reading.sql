-- One wide row per usable labelled reading, only its own channel filled.
SELECT id, engine_id, timestamp, failure,
       CASE WHEN reading_type = 'voltage' THEN value END AS voltage,
       CASE WHEN reading_type = 'rotor_speed_rpm' THEN value END AS rotor_speed_rpm,
       CASE WHEN reading_type = 'thrust_newton' THEN value END AS thrust_newton,
       CASE WHEN reading_type = 'temperature_celsius' THEN value END AS temperature_celsius
FROM labelled_readings
WHERE value IS NOT NULL AND NOT isnan(value) AND failure IS NOT NULL
  AND reading_type IN ('voltage', 'rotor_speed_rpm', 'thrust_newton', 'temperature_celsius')
