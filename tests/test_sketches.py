"""Approximate answers stay inside their stated error against exact ones."""

from __future__ import annotations

import numpy as np

from aerowatch.plans import reports
from frames import duckdb_frame

DISTINCT_USABLE = """
SELECT reading_type, value FROM (
  SELECT reading_type, value, row_number() OVER (PARTITION BY id ORDER BY received_at DESC,
         engine_id DESC NULLS LAST, reading_type DESC NULLS LAST, value DESC NULLS LAST) AS rn
  FROM readings WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1
"""


def test_quantiles_have_at_most_one_percent_rank_error(spark, data_root):
    data_dir = data_root / "sf0.01"
    got = reports.approx_value_quantiles_report(spark, str(data_dir)).toPandas()
    exact = duckdb_frame(data_dir, DISTINCT_USABLE)
    assert set(got["reading_type"]) == set(exact["reading_type"])
    for _, row in got.iterrows():
        values = np.sort(exact.loc[exact.reading_type == row["reading_type"], "value"].to_numpy())
        assert row["n"] == len(values)
        for q, column in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = row[column]
            assert v in set(values)
            assert np.mean(values <= v) >= q - 0.01
            assert np.mean(values < v) <= q + 0.01


def test_daily_engine_counts_are_within_five_percent(spark, data_root):
    data_dir = data_root / "sf0.01"
    got = reports.approx_active_engines_daily_report(spark, str(data_dir)).toPandas()
    exact = duckdb_frame(data_dir, "SELECT CAST(timestamp AS DATE) AS day, count(DISTINCT engine_id) AS e, "
                                   "count(*) AS n FROM readings GROUP BY 1")
    merged = got.assign(day=got["day"].astype(str)).merge(exact.assign(day=exact["day"].astype(str)), on="day")
    assert len(merged) == len(got) == len(exact)
    assert (merged["n_rows"] == merged["n"]).all()
    assert (abs(merged["n_engines"] - merged["e"]) <= 0.05 * merged["e"]).all()
