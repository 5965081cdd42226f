"""Reports against their DuckDB statements, in order, and their plans."""

from __future__ import annotations

import pytest
from oracle import assert_matches, spark_rows
from pyspark.sql import functions as F

from fareline.operators import reports
from fareline.plans import inspect, queries


@pytest.mark.parametrize("name", ["trips_by_hour", "payment_type_summary", "pickup_period_summary"])
def test_report_on_odd_rows(spark, odd, name):
    assert_matches(getattr(queries, name)(spark, odd), odd, name, ordered=True)


def test_hourly_report_counts_sum_to_clean_rows(spark, sf001):
    report = queries.trips_by_hour(spark, sf001).collect()
    assert len(report) == 24
    assert sum(r.trip_count for r in report) == queries.clean_trips(spark, sf001).count()


def test_report_bundle_equals_single_reports(spark, sf01):
    clean = queries.clean_trips(spark, sf01)
    bundle = reports.report_bundle(clean)
    for name, df in bundle.items():
        assert spark_rows(df) == spark_rows(getattr(reports, name)(clean)), name


def test_count_ties_break_on_the_key(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 2)], "k string, v int")
    out = reports.class_distribution(df.select("k").union(df.filter("k = 'c'").select("k")), "k").collect()
    assert [r.k for r in out] == ["c", "a", "b"]


def test_sql_over_trips_runs_caller_statement(spark, sf01):
    assert_matches(queries.sql_over_trips(spark, sf01), sf01, "tips_by_weekday", ordered=True)
    hours = queries.sql_over_trips(spark, sf01, "SELECT count(DISTINCT pickup_hour) AS n FROM taxi_trips").first().n
    assert hours == 24


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pickup_zone_summary_matches_sql(spark, scale):
    from oracle import data_root

    folder = str(data_root() / scale)
    n = assert_matches(queries.pickup_zone_summary(spark, folder), folder, "pickup_zone_summary", ordered=True)
    assert n > 100


def test_pickup_zone_summary_aggregates_before_joining(spark, sf01):
    plan = inspect.plan_text(queries.pickup_zone_summary(spark, sf01), "simple")
    join_at = plan.index("Join")
    assert plan.index("partial_count", join_at) > join_at
    shares = queries.pickup_zone_summary(spark, sf01).agg({"trip_share": "sum"}).first()[0]
    assert shares == pytest.approx(1.0)


@pytest.mark.parametrize(
    "name", ["trips_by_hour", "payment_type_summary", "monthly_revenue", "pickup_period_summary"]
)
def test_reports_combine_in_each_task_before_the_shuffle(spark, sf01, name):
    plan = inspect.plan_text(getattr(queries, name)(spark, sf01), "simple").split("== Initial Plan ==")[-1]
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    below = "\n".join(lines[exchange:])
    assert "HashAggregate" in below and "partial_" in below
    assert "FileScan parquet" in below


def test_zone_demand_by_hour(spark):
    trips = spark.createDataFrame([(1, 8), (1, 8), (1, 8), (2, 8), (2, 9), (None, 9), (99, 9)], "PULocationID int, pickup_hour int")
    zones = spark.createDataFrame([(1, "A", "x "), (2, "B", "x ")], "LocationID int, Borough string, Zone string")
    found = {tuple(r) for r in reports.zone_demand_by_hour(trips, zones).collect()}
    assert found == {(1, 8, "A", "x ", 3, 0.75), (2, 8, "B", "x ", 1, 0.75), (2, 9, "B", "x ", 1, 1.0)}


def test_late_delivery_summary(spark):
    rows = [(0, "2025-03-02 23:55:00Z"), (0, "2025-03-02 23:54:59.999999Z"), (2, "2025-03-03 00:29:00Z")]
    events = spark.createDataFrame(rows, "micro_batch_id int, t string").withColumn("event_timestamp", F.col("t").cast("timestamp"))
    assert {tuple(r) for r in reports.late_delivery_summary(events).collect()} == {(0, 2, 1), (2, 1, 0)}
