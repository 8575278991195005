-- The distinct points of one engine's four trend plots since the start time.
SELECT DISTINCT CAST(p.panel AS INTEGER) AS panel, p.label || ' Readings : ENGINE_1' AS title, r.timestamp, r.value
FROM readings r JOIN (VALUES ('voltage', 1, 'Voltage'), ('rotor_speed_rpm', 2, 'Rotor Speed (RPM)'),
  ('thrust_newton', 3, 'Thrust (Newton)'), ('temperature_celsius', 4, 'Temperature (Celsius)')) p(reading_type, panel, label)
  ON r.reading_type = p.reading_type
WHERE r.engine_id = 'engine_1' AND r.timestamp >= TIMESTAMP '2024-03-08 00:00:00'
  AND r.value IS NOT NULL AND NOT isnan(r.value)
