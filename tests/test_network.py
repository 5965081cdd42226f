"""Neural fare regressor: gradients, training progress, quality and laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.models import network
from fareline.plans import jobs, queries


def test_gradient_matches_finite_differences():
    params = network.init_params(3)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(16, 9))
    y = rng.normal(size=16) * 2.5
    _, grad, _ = network.loss_and_grad(params, x, y)
    eps = 1e-6
    for i in range(0, len(params), 53):
        up, down = params.copy(), params.copy()
        up[i] += eps
        down[i] -= eps
        numeric = (network.loss_and_grad(up, x, y)[0] - network.loss_and_grad(down, x, y)[0]) / (2 * eps)
        assert numeric == pytest.approx(grad[i], abs=1e-7)


def test_forward_agrees_with_training_pass():
    params = network.init_params(5)
    x = np.random.default_rng(2).normal(size=(8, 9))
    _, _, err = network.loss_and_grad(params, x, np.zeros(8))
    assert np.allclose(network.forward(params, x), err)


def test_glorot_init_and_size():
    p = network.init_params(42)
    assert len(p) == network.param_count() == 2753
    w1 = network.unflatten(p)[0]
    assert np.abs(w1).max() <= math.sqrt(6 / (9 + 64))


def test_network_learns_and_beats_the_mean(spark, sf01, scratch):
    clean = queries.clean_trips(spark, sf01)
    out = jobs.run_network(clean, scratch, epochs=2, batch_size=32)
    res = out.result.first()
    n = queries.fare_model_frame(spark, sf01).count()
    assert res.test_rows == math.ceil(n / 5) and res.train_rows == n - res.test_rows
    preds = out.outputs["predictions"]
    sd = preds.agg(F.stddev_pop("label")).first()[0]
    assert 0 <= res.mae <= res.rmse < sd
    hist = out.outputs["history"].orderBy("epoch").collect()
    assert [h.epoch for h in hist] == [1, 2]
    assert hist[1].loss < hist[0].loss and all(0 <= h.scaled_mae <= h.scaled_rmse for h in hist)
    record = spark.read.json(out.paths["metrics"]).first()
    assert record.train_rows == res.train_rows and len(record.feature_mean) == 9
    ids = preds.select("trip_id")
    split = queries.every_fifth_test_split(spark, sf01).filter("split = 'test'").select("trip_id")
    assert ids.exceptAll(split).count() == 0 and split.exceptAll(ids).count() == 0


def test_many_shards_average_to_a_working_model(spark, sf01, scratch):
    clean = queries.clean_trips(spark, sf01)
    out = jobs.run_network(clean, scratch, epochs=1, batch_size=16, shards=4, rounds_per_epoch=8)
    res = out.result.first()
    sd = out.outputs["predictions"].agg(F.stddev_pop("label")).first()[0]
    assert res.rmse < sd


WORKER_SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
import numpy as np
from pyspark.sql import SparkSession
from fareline.models import network
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
model = network.NetworkModel(params=network.init_params(1), feature_cols=tuple(f"x{{i}}" for i in range(9)))
df = spark.createDataFrame([tuple(float(i + j) for j in range(9)) for i in range(20)], ", ".join(f"x{{i}} double" for i in range(9)))
out = network.predict_network(model, df, 10.0, 2.0).collect()
expected = network.forward(model.params, np.array([[float(i + j) for j in range(9)] for i in range(20)])) * 2.0 + 10.0
assert np.allclose([r.prediction for r in out], expected)
print("workers-ok")
"""


def test_tasks_run_without_the_package_on_the_worker_path(tmp_path):
    import os
    import subprocess
    import sys
    from pathlib import Path

    repo = str(Path(__file__).resolve().parents[1])
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    result = subprocess.run(
        [sys.executable, "-c", WORKER_SCRIPT.format(repo=repo)],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert "workers-ok" in result.stdout, result.stderr[-3000:]


def test_training_resumes_from_stored_state(spark, scratch):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 9))
    y = x @ rng.normal(size=9) * 0.3
    # Made-up standardized rows for the test.
    rows = spark.createDataFrame(
        [(i, *map(float, x[i]), float(y[i])) for i in range(600)],
        "position long, " + ", ".join(f"z{j} double" for j in range(9)) + ", zy double",
    )
    network.write_training_rows(rows, f"{scratch}/rows", 3, 600)
    cols = [f"z{j}" for j in range(9)]
    common = dict(batch_size=16, rounds_per_epoch=3, shards=4)
    whole = network.fit_network(spark, f"{scratch}/rows", cols, "zy", 600, epochs=2, **common)
    network.fit_network(spark, f"{scratch}/rows", cols, "zy", 600, epochs=1, state_dir=f"{scratch}/state", **common)
    resumed = network.fit_network(spark, f"{scratch}/rows", cols, "zy", 600, epochs=2, state_dir=f"{scratch}/state", **common)
    assert np.allclose(resumed.params, whole.params)
    assert [h["epoch"] for h in resumed.history] == [1, 2]
    assert resumed.history[1]["loss"] == pytest.approx(whole.history[1]["loss"])
    again = network.fit_network(spark, f"{scratch}/rows", cols, "zy", 600, epochs=2, state_dir=f"{scratch}/state", **common)
    assert np.allclose(again.params, whole.params)
