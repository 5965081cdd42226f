"""Profiles: null counts, ranges, column profile, retention, feature statistics."""

from __future__ import annotations

import math

import pytest
from oracle import assert_matches

from fareline.operators import quality
from fareline.plans import queries
from fareline.sources.trips import read_trips


@pytest.mark.parametrize(
    "name", ["null_counts", "numeric_ranges", "retention_summary", "raw_quality_profile", "column_profile", "feature_stats"]
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_matches_sql(spark, name, scale):
    from oracle import data_root

    folder = str(data_root() / scale)
    assert_matches(getattr(queries, name)(spark, folder), folder, name)


def test_nan_is_a_value_not_a_null(spark):
    df = spark.createDataFrame(
        [(1, 2.0, float("nan"), 3.0), (None, None, 5.0, -4.0), (3, 1.0, 7.0, None)],
        "passenger_count bigint, trip_distance double, fare_amount double, total_amount double",
    )
    nulls = quality.null_counts(df, ["passenger_count", "trip_distance", "fare_amount"]).first()
    assert (nulls.passenger_count, nulls.trip_distance, nulls.fare_amount) == (1, 1, 0)
    ranges = quality.numeric_ranges(df).first()
    assert ranges.min_fare_amount == 5.0 and math.isnan(ranges.max_fare_amount)
    assert (ranges.min_total_amount, ranges.max_total_amount) == (-4.0, 3.0)


def test_constant_feature_has_floored_deviation(spark):
    df = spark.createDataFrame([(4.0, 1.0), (4.0, 3.0)], "c double, v double")
    rows = {r.column: r for r in quality.feature_stats(df, ["c", "v"]).collect()}
    assert rows["c"].std == pytest.approx(1e-6) and rows["c"].mean == 4.0
    assert rows["v"].std == pytest.approx(1.0) and rows["c"].row_count == 2


def test_retention_of_empty_input_is_null(spark, sf001):
    raw = queries.raw_trips(spark, sf001).limit(0)
    row = quality.retention_summary(raw).first()
    assert (row.raw_rows, row.clean_rows, row.rows_removed, row.retention_rate) == (0, 0, 0, None)


def test_retention_by_file_includes_empty_files(spark, sf001, scratch):
    raw = queries.raw_trips(spark, sf001)
    raw.repartition(3).write.parquet(f"{scratch}/trips")
    raw.limit(0).write.mode("append").parquet(f"{scratch}/trips")
    files = read_trips(spark, f"{scratch}/trips")
    out = quality.retention_by_file(files).collect()
    summary = quality.retention_summary(files).first()
    assert sum(r.raw_rows for r in out) == summary.raw_rows == 3000
    assert sum(r.clean_rows for r in out) == summary.clean_rows
    assert any(r.raw_rows == 0 and r.clean_rows == 0 for r in out)
    assert len(out) == len(files.inputFiles())


def test_scale_settings_grow_with_input():
    from fareline.session import scale_settings

    small = scale_settings(10 << 30, 8)
    large = scale_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(large["spark.sql.shuffle.partitions"]) == 100_000
    assert large["spark.sql.adaptive.enabled"] == "true"
