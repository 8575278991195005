-- Channel levels by whole minute from 60 minutes before to 60 minutes after each labelled failure begins.
WITH r AS (SELECT * FROM labelled_readings WHERE failure IS NOT NULL),
t AS (SELECT engine_id, timestamp, max(failure) = 1 AS failed FROM r GROUP BY ALL),
o AS (SELECT engine_id, timestamp AS onset FROM t
      QUALIFY failed AND NOT coalesce(lag(failed) OVER (PARTITION BY engine_id ORDER BY timestamp), false)),
m AS (SELECT r.reading_type, r.value, o.engine_id, o.onset,
             CAST(floor((epoch_us(r.timestamp) - epoch_us(o.onset)) / 60000000.0) AS INTEGER) AS minute
      FROM r JOIN o ON r.engine_id = o.engine_id AND r.timestamp BETWEEN o.onset - INTERVAL 60 MINUTE AND o.onset + INTERVAL 60 MINUTE
      WHERE r.value IS NOT NULL AND NOT isnan(r.value))
SELECT reading_type, minute, count(DISTINCT (engine_id, onset)) AS n_onsets, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value
FROM m GROUP BY reading_type, minute
