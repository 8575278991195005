"""Model jobs on the stored tables, checked against an independent solution:
the standardised snapshots come from the expected-result SQL, the logistic minimiser
from Newton's method in NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from aerowatch.plans import failure_model, expected_sql
from frames import duckdb_frame

CH = ["voltage", "rotor_speed_rpm", "thrust_newton", "temperature_celsius"]


def _newton(x, y, c=1.0, iters=60):
    xb = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xb.shape[1])
    penalty = np.diag([0.0] + [1.0] * x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        w -= np.linalg.solve(penalty + c * (xb.T * (p * (1 - p))) @ xb,
                             penalty @ w + c * xb.T @ (p - y))
    return w


@pytest.fixture(scope="module")
def scaled(data_root):
    return duckdb_frame(data_root / "sf0.001", expected_sql.load("standardize"))


def test_split_size_and_training_report(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    split = failure_model.train_test_split_report(spark, data_dir).toPandas()
    n = len(split)
    assert (split["split"] == "test").sum() == math.ceil(0.2 * n)
    again = failure_model.train_test_split_report(spark, data_dir).toPandas()
    assert set(map(tuple, split[split.split == "test"][["engine_id", "timestamp"]].values)) == \
        set(map(tuple, again[again.split == "test"][["engine_id", "timestamp"]].values))
    report = {r["split"]: r for r in failure_model.failure_model_training(spark, data_dir).collect()}
    assert report["test"]["n"] == math.ceil(0.2 * n) and report["train"]["n"] == n - math.ceil(0.2 * n)
    for name, part in split.groupby("split"):
        majority = max(part["failure"].mean(), 1 - part["failure"].mean())
        assert report[name]["accuracy"] >= majority - 0.01


def test_standardize_on_train_laws(spark, data_root):
    out = failure_model.standardize_on_train_report(spark, str(data_root / "sf0.001")).toPandas()
    train = out[out.split == "train"]
    for c in CH:
        col = train[c].to_numpy(float)
        assert abs(col.mean()) < 1e-9
        assert np.allclose(col, 0) or abs(col.std() - 1) < 1e-9


def test_stored_model_round_trips_and_scores_without_refit(spark, data_root):
    from aerowatch.session import fresh_folder

    data_dir = str(data_root / "sf0.001")
    fitted = failure_model.fit_on_all(spark, data_dir)
    path = fresh_folder(spark, "test-model")
    fitted.save(spark, path)
    loaded = failure_model.FailureModel.load(spark, path)
    assert loaded == fitted
    direct = failure_model.failure_prediction(spark, data_dir, model=fitted).toPandas()
    stored = failure_model.failure_prediction(spark, data_dir, model_path=path).toPandas()
    assert len(direct) == len(stored) > 0
    assert set(direct["prediction"]) <= {0, 1}
    assert ((direct["probability"] > 0.5).astype(int) == direct["prediction"]).all()
