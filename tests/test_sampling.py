"""Samples, splits, positions and capped inputs."""

from __future__ import annotations

import math

from oracle import assert_matches
from pyspark.sql import functions as F

from fareline.operators import sampling
from fareline.plans import queries


def test_sample_size_within_bounds_and_subset(spark, sf01):
    clean = queries.clean_trips(spark, sf01)
    n = clean.count()
    sample = sampling.sample_rows(clean, 0.03, 42)
    k = sample.count()
    assert abs(k - n * 0.03) <= 5 * math.sqrt(n * 0.03 * 0.97) + 1
    assert sample.join(clean, "trip_id", "left_anti").count() == 0
    assert sample.select("trip_id").distinct().count() == k
    assert sampling.sample_rows(clean, 1.0) is clean


def test_split_is_disjoint_and_complete(spark, sf01):
    out = queries.train_test_split(spark, sf01)
    n = queries.fare_model_frame(spark, sf01).count()
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == n
    assert out.select("trip_id").distinct().count() == n
    assert abs(counts["test"] - 0.2 * n) <= 5 * math.sqrt(0.16 * n) + 1


def test_every_fifth_split_matches_sql(spark, sf01):
    assert_matches(queries.every_fifth_test_split(spark, sf01), sf01, "every_fifth_test_split")


def test_modulo_split_of_eleven_rows(spark):
    df = spark.createDataFrame([(i * 7 % 11,) for i in range(11)], "trip_id long").repartition(4)
    out = sampling.modulo_split(df, ["trip_id"], 5).orderBy("position").collect()
    assert [r.position for r in out] == list(range(11))
    assert [r.position for r in out if r.split == "test"] == [0, 5, 10]
    assert [r.trip_id for r in out] == list(range(11))


def test_positions_do_not_depend_on_layout(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("trip_id"))
    a = sampling.with_position(base.repartition(7), ["trip_id"]).select("trip_id", "position")
    b = sampling.with_position(base.coalesce(1), ["trip_id"]).select("trip_id", "position")
    assert a.exceptAll(b).count() == 0
    assert a.filter(F.col("trip_id") != F.col("position")).count() == 0


def test_cap_rows_takes_first_rows_in_order(spark):
    base = spark.range(0, 1000).select((999 - F.col("id")).alias("trip_id")).repartition(5)
    assert [r.trip_id for r in sampling.cap_rows(base, 10, ["trip_id"]).collect()] == list(range(10))
    assert sampling.cap_rows(base, None, ["trip_id"]).count() == 1000
    assert sampling.cap_rows(base, 5000, ["trip_id"]).count() == 1000


def test_cap_filters_by_key_before_the_top_k(spark):
    base = spark.range(0, 5000).select((4999 - F.col("id")).alias("trip_id")).repartition(3)
    capped = sampling.cap_rows(base, 20, ["trip_id"])
    assert [r.trip_id for r in capped.collect()] == list(range(20))
    assert "<=" in capped._jdf.queryExecution().optimizedPlan().toString()


def test_cap_keeps_rows_of_equal_and_null_keys(spark):
    base = spark.createDataFrame([(None,), *[(1,)] * 50, (2,)], "trip_id long")
    assert [r.trip_id for r in sampling.cap_rows(base, 3, ["trip_id"]).collect()] == [None, 1, 1]


def test_sampled_hourly_demand_within_error(spark, sf01):
    exact = {r.pickup_hour: r for r in queries.trips_by_hour(spark, sf01).collect()}
    clean = queries.clean_trips(spark, sf01)
    fare_sd = {
        r.pickup_hour: r.sd
        for r in clean.groupBy("pickup_hour").agg(F.stddev_pop("fare_amount").alias("sd")).collect()
    }
    f = 0.03
    for r in queries.sampled_trips_by_hour(spark, sf01).collect():
        n = exact[r.pickup_hour].trip_count
        assert abs(r.estimated_trip_count - n) <= 5 * math.sqrt(n * (1 - f) / f) + 1 / f
        assert abs(r.avg_fare - exact[r.pickup_hour].avg_fare) <= 5 * fare_sd[r.pickup_hour] / math.sqrt(r.sampled_trips) + 0.01


def test_sample_and_split_with_one_seed_are_independent(spark):
    rows = spark.range(0, 20000).withColumnRenamed("id", "trip_id")
    sample = sampling.sample_rows(rows, 0.1, 42)
    train, test = sampling.random_split(sample, (0.8, 0.2), 42)
    n = sample.count()
    assert abs(test.count() - 0.2 * n) <= 5 * math.sqrt(0.16 * n) + 1


def test_reading_positions_again_does_not_shuffle(spark):
    """However large the rows seem to the planner, they stay where they are and the offsets come to them."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        out = sampling.with_position(spark.range(100).toDF("trip_id").repartition(5), ["trip_id"])
        assert "Exchange hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
        assert [r.position for r in out.orderBy("trip_id").collect()] == list(range(100))
    finally:
        spark.conf.set(key, before)
