"""Adding deliveries to the stored clean table, comparing fare models, and drift of features."""

from __future__ import annotations

from pathlib import Path

import pytest
from oracle import assert_matches
from pyspark.sql import functions as F

from fareline.operators import drift, sampling
from fareline.plans import jobs, queries
from fareline.sources.trips import read_clean


@pytest.mark.parametrize("name", ["refresh_clean_trips", "event_feature_drift"])
def test_matches_sql(spark, odd, name):
    assert assert_matches(getattr(queries, name)(spark, odd), odd, name) > 0


def files(path: str) -> set[str]:
    return {str(p) for p in Path(path).rglob("*.parquet")}


def test_refresh_replaces_trips_and_rewrites_only_their_months(spark, sf001, scratch):
    raw = queries.raw_trips(spark, sf001)
    path = f"{scratch}/clean"
    jobs.refresh_clean(raw, path)
    before = files(path)
    assert jobs.refresh_clean(raw, path) == [] and files(path) == before

    # One trip of March moves to May, another one changes its fare; February stays as it is.
    march = [r.trip_id for r in queries.clean(spark, sf001).where("pickup_month = 3").orderBy("trip_id").limit(2).collect()]
    moved, dearer = F.col("trip_id") == march[0], F.col("trip_id") == march[1]
    two_months = F.expr("INTERVAL 61 DAYS")
    later = raw.where(moved | dearer).withColumns(
        {c: F.when(moved, F.col(c) + two_months).otherwise(F.col(c)) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")}
        | {"tip_amount": F.when(dearer, F.lit(99.0)).otherwise(F.col("tip_amount"))}
    )
    assert jobs.refresh_clean(later, path) == [3, 5]
    assert {f for f in before if "month=2/" in f} <= files(path)
    expected = queries.clean(spark, sf001).join(later.select("trip_id"), "trip_id", "left_anti").unionByName(jobs.cleaning.clean_trips(later))
    found = read_clean(spark, path)
    assert found.count() == expected.count() and found.exceptAll(expected).count() == 0


def test_refresh_empties_a_month(spark, sf001, scratch):
    raw = queries.raw_trips(spark, sf001)
    one = queries.clean(spark, sf001).where("pickup_month = 3").orderBy("trip_id").first().trip_id
    trip = raw.where(F.col("trip_id") == one)
    jobs.refresh_clean(trip, scratch + "/clean")
    shift = F.expr("INTERVAL 61 DAYS")
    later = trip.withColumns({c: F.col(c) + shift for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")})
    jobs.refresh_clean(later, scratch + "/clean")
    assert [r.pickup_month for r in read_clean(spark, scratch + "/clean").collect()] == [5]


def test_all_models_are_ranked_on_the_same_trips(spark, sf01, scratch):
    rows = {r.model: r for r in jobs.run_model_comparison(queries.clean(spark, sf01), scratch).result.collect()}
    assert set(rows) == {"mean", "tariff", "ridge", "network", "trees"}
    assert len({r.test_rows for r in rows.values()}) == 1
    assert sorted(r.model_rank for r in rows.values()) == [1, 2, 3, 4, 5]
    assert all(rows[m].rmse < rows["mean"].rmse for m in ("ridge", "network", "trees")) and rows["mean"].r2 <= 0
    assert all(0 <= r.mae <= r.rmse for r in rows.values())


def test_model_comparison_sorts_the_trips_once(spark, sf001, scratch, monkeypatch):
    sorts, split = [], sampling.modulo_split
    monkeypatch.setattr(sampling, "modulo_split", lambda *args: sorts.append(args) or split(*args))
    jobs.run_model_comparison(queries.clean(spark, sf001), scratch, trees=2, depth=2)
    assert len(sorts) == 1


def test_drift_of_odd_columns(spark):
    training = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    events = spark.createDataFrame([(2, 1), (3, None), (None, None)], "a int, b int")
    found = {r.feature: (r.event_count, r.null_count, r.drift) for r in drift.feature_drift(training, events, ["a", "b"]).collect()}
    assert found == {"a": (2, 1, 0.5), "b": (1, 2, None)}
    assert drift.feature_drift(events, training, ["a"]).first().drift == 0.5
