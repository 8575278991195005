-- Per channel and side, the value that as a limit catches the largest share of failed over healthy readings.
WITH r AS (SELECT reading_type, value, count(*) FILTER (failure = 1) AS f, count(*) FILTER (failure = 0) AS h FROM labelled_readings
           WHERE value IS NOT NULL AND NOT isnan(value) AND failure IN (0, 1) GROUP BY ALL),
c AS (SELECT reading_type, value, sum(f) OVER t AS all_f, sum(h) OVER t AS all_h, sum(f) OVER up AS low_f, sum(h) OVER up AS low_h,
             sum(f) OVER down AS high_f, sum(h) OVER down AS high_h
      FROM r WINDOW t AS (PARTITION BY reading_type), up AS (PARTITION BY reading_type ORDER BY value),
                    down AS (PARTITION BY reading_type ORDER BY value DESC)),
s AS (SELECT reading_type, 'low' AS side, value, low_f AS caught, low_h AS alarms, all_f, all_h FROM c
      UNION ALL SELECT reading_type, 'high', value, high_f, high_h, all_f, all_h FROM c)
SELECT reading_type, side, value AS threshold, caught / all_f AS caught_share, alarms / all_h AS false_alarm_share
FROM s WHERE all_f > 0 AND all_h > 0 AND caught * all_h > alarms * all_f
QUALIFY row_number() OVER (PARTITION BY reading_type, side ORDER BY caught * all_h - alarms * all_f DESC, caught + alarms) = 1
