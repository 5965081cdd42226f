"""The batch processing job end to end."""

from __future__ import annotations

import glob

import pytest
from oracle import spark_rows

from fareline.operators import cleaning
from fareline.plans import jobs, queries
from fareline.sources import sinks
from fareline.sources.trips import read_clean


def test_processing_job_outputs(spark, sf001, scratch):
    raw = queries.raw_trips(spark, sf001)
    out = jobs.run_processing(raw, scratch)
    retention = out.result.first()
    clean = queries.clean_trips(spark, sf001)
    assert retention.raw_rows == 3000 and retention.clean_rows == clean.count()
    assert retention.rows_removed == 3000 - retention.clean_rows
    assert retention.retention_rate == pytest.approx(retention.clean_rows / 3000)
    stored = read_clean(spark, out.paths["clean_trips"])
    assert stored.exceptAll(clean).count() == 0 and clean.exceptAll(stored).count() == 0
    profile = out.outputs["raw_profile"].first()
    expected = queries.raw_quality_profile(spark, sf001).first()
    assert profile.asDict() == pytest.approx(expected.asDict(), nan_ok=True) or profile == expected
    for name in ["trips_by_hour", "payment_type_summary", "distance_bucket_summary", "monthly_revenue", "weekend_bucket_summary"]:
        files = glob.glob(f"{out.paths[name]}/*.csv")
        assert len(files) == 1, name
        report = getattr(queries, name)(spark, sf001)
        assert spark_rows(sinks.read_csv(spark, out.paths[name], report.schema)) == spark_rows(report), name


def test_processing_job_rejects_missing_columns(spark, sf001, scratch):
    raw = queries.raw_trips(spark, sf001).drop("fare_amount", "tip_amount")
    with pytest.raises(cleaning.MissingColumnsError, match="fare_amount, tip_amount"):
        jobs.run_processing(raw, scratch)


def test_pipeline_and_tuning_records(spark, sf01, scratch):
    clean = queries.clean_trips(spark, sf01)
    pipe_job = jobs.run_pipeline(clean, f"{scratch}/p")
    pipe = pipe_job.result.first()
    assert pipe.features == list(queries.FARE_FEATURES) and 0 <= pipe.mae <= pipe.rmse and pipe.r2 <= 1
    # The fitted unit scores new rows on its own.
    fresh = queries.fare_model_frame(spark, sf01).limit(5)
    assert pipe_job.model.transform(fresh).select("prediction").count() == 5
    tuned = jobs.run_tuning(clean, f"{scratch}/t")
    grid = tuned.outputs["grid"].collect()
    best = min(grid, key=lambda r: r.validation_rmse)
    row = tuned.result.first()
    assert (row.best_reg_param, row.best_elastic_net_param) == (best.reg_param, best.elastic_net_param)
    assert len(glob.glob(f"{scratch}/t/pickup_period_summary/*.csv")) == 1
    stored = spark.read.json(tuned.paths["metrics"]).first()
    assert len(stored.param_grid) == 4 and stored.best_params.reg_param == row.best_reg_param
