"""Engine sensor telemetry analytics on Spark.

The package turns long-format sensor readings (one row per engine, channel,
time and value) into health reports, alert tables, trend series, feature
tables and failure models. Every operator is a function from DataFrames to
DataFrames, so jobs compose with ``df.transform`` and run wherever the
session runs: a laptop in ``local[*]`` mode or a cluster reading the full
fleet history.

Layout:

* ``sources``   - typed readers for the tables and the CSV delivery files.
* ``functions`` - Column expressions shared by operators (usable values,
  colour rules, alert text, neuron score).
* ``operators`` - the relational building blocks: thresholds, health,
  statistics, series, fills, features, model, data quality.
* ``plans``     - end-to-end jobs over a data folder, with their defaults.
* ``streaming`` - Structured Streaming versions of the health and ingest jobs.
"""

__version__ = "0.1.0"
