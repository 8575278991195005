"""The command-line runner writes a job's result to a new location."""

from __future__ import annotations

import pytest

from aerowatch.plans import cli
from aerowatch.session import fresh_folder


def test_cli_writes_job_output(spark, data_root):
    out = fresh_folder(spark, "test-cli")
    cli.main(["engine_health", "--data", str(data_root / "sf0.001"), "--output", out,
              "--set", "engine=engine_2", "--set", "margin=0.1"])
    rows = spark.read.parquet(out).collect()
    assert rows and {r["engine_id"] for r in rows} == {"engine_2"}


def test_cli_rejects_unknown_parameters(spark, data_root):
    with pytest.raises(SystemExit):
        cli.main(["fleet_health", "--data", str(data_root / "sf0.001"), "--set", "colour=red"])
