"""Demand forecasts, monthly backtests and daily sketches against exact or separate computations."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fareline.models import backtest, metrics, prepare, regression
from fareline.operators import demand, sketches
from fareline.plans import jobs, queries
from fareline.schema import FARE_FEATURES

START = datetime(2025, 12, 1)


def zones(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/taxi_zones.parquet")


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_forecast_beats_last_week(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    job = jobs.run_demand_forecast(queries.clean(spark, data_dir), zones(spark, data_dir), scratch)
    record = json.loads(next(Path(job.paths["metrics"]).glob("part-*")).read_text())
    assert record["zone_hours"] == 265 * 168
    assert record["forecast_rmse"] < record["last_week_rmse"]
    assert job.result.where("forecast is null or isnan(forecast) or forecast < 0").count() == 0


def test_forecast_counts_and_ignores_later_trips(spark, sf01):
    clean = queries.clean(spark, sf01).select("PULocationID", "tpep_pickup_datetime").cache()
    lookup = zones(spark, sf01)
    whole = demand.forecast_demand(demand.hourly_demand(clean), lookup, START)
    known = demand.forecast_demand(demand.hourly_demand(clean.where(F.col("tpep_pickup_datetime") < F.lit(START))), lookup, START)
    key = ["PULocationID", "pickup_time"]
    both = whole.join(known.select(*key, F.col("forecast").alias("before"), F.col("trip_count").alias("none")), key)
    assert both.count() == 265 * 168
    assert both.where("abs(forecast - before) > 1e-9 or none != 0").count() == 0
    in_week = clean.where("PULocationID is not null and tpep_pickup_datetime >= '2025-12-01' and tpep_pickup_datetime < '2025-12-08'")
    assert whole.agg(F.sum("trip_count")).first()[0] == in_week.count()
    week_before = clean.where("PULocationID is not null and tpep_pickup_datetime >= '2025-11-24' and tpep_pickup_datetime < '2025-12-01'")
    assert whole.agg(F.sum("last_week_count")).first()[0] == week_before.count()


def test_forecast_without_any_trips(spark, sf001):
    none = demand.hourly_demand(queries.clean(spark, sf001).where("false"))
    assert demand.forecast_demand(none, zones(spark, sf001)).where("forecast = 0 and trip_count = 0").count() == 265 * 168


def test_backtest_equals_separate_fits(spark, sf01):
    rows = prepare.fare_model_frame(queries.clean(spark, sf01)).cache()
    scores = {r.pickup_month: r for r in backtest.backtest_by_month(rows).collect()}
    assert sorted(scores) == list(range(2, 13))
    for month in (2, 7):
        earlier, own = rows.where(F.col("pickup_month") < month), rows.where(F.col("pickup_month") == month)
        expected = metrics.regression_metrics(regression.predict(regression.fit_fare_regression(earlier), own)).first()
        found = scores[month]
        assert (found.train_rows, found.test_rows) == (earlier.count(), expected.row_count)
        for name in ("rmse", "mae", "r2"):
            assert found[name] == pytest.approx(expected[name], rel=1e-6)
    rows.unpersist()


def test_backtest_of_odd_months(spark):
    """Made-up rows: one month alone gives no score, equal labels give no r2."""
    columns = ", ".join(f"{c} double" if c != "pickup_month" else "pickup_month int" for c in (*FARE_FEATURES, "label"))
    row = lambda month, miles, fare: tuple(month if c == "pickup_month" else miles if c == "trip_distance" else 1.0 for c in FARE_FEATURES) + (fare,)
    first = [row(3, 1.0, 5.0), row(3, 2.0, 9.0)]
    assert backtest.backtest_by_month(spark.createDataFrame(first, columns)).count() == 0
    both = backtest.backtest_by_month(spark.createDataFrame([*first, row(5, 1.0, 7.0), row(5, 3.0, 7.0)], columns)).collect()
    assert [(r.pickup_month, r.train_rows, r.test_rows, r.r2) for r in both] == [(5, 2, 2, None)]


@pytest.mark.parametrize("days", [1, 28])
def test_sketches_are_close_to_exact_values(spark, sf01, days):
    clean = queries.clean(spark, sf01).select("tpep_pickup_datetime", "PULocationID", "DOLocationID", "fare_amount").cache()
    found = sketches.trailing_periods(sketches.daily_summaries(clean), days).alias("s")
    dated = clean.withColumn("day", F.to_date("tpep_pickup_datetime"))
    within = dated.join(found, (F.col("day") <= F.col("s.pickup_date")) & (F.col("day") > F.date_sub("s.pickup_date", days)))
    exact = within.groupBy("pickup_date", "trip_count", "route_count", "median_fare").agg(
        F.count("*").alias("n"),
        F.count_distinct("PULocationID", "DOLocationID").alias("routes"),
        F.avg((F.col("fare_amount") <= F.col("median_fare")).cast("int")).alias("below"),
        F.avg((F.col("fare_amount") >= F.col("median_fare")).cast("int")).alias("above"),
    )
    rows = exact.collect()
    assert len(rows) == dated.select("day").distinct().count()
    for r in rows:
        assert r.trip_count == r.n and abs(r.route_count - r.routes) <= 0.05 * r.routes and min(r.below, r.above) >= 0.48
    clean.unpersist()
