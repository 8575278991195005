-- Rows, engines and snapshots per failure label.
SELECT failure, count(*) AS n_rows, count(DISTINCT engine_id) AS n_engines,
       count(DISTINCT (engine_id, timestamp)) AS n_snapshots
FROM labelled_readings GROUP BY failure
