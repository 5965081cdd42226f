"""Projection, completeness and cleaning against their DuckDB statements and plans."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_matches
from pyspark.sql import functions as F

from fareline.operators import cleaning
from fareline.plans import inspect, queries
from fareline.schema import CLEAN_COLUMNS, DEFAULT_RULES, RAW_TRIP_SCHEMA, SOURCE_COLUMNS
from fareline.sources.trips import read_trips, trip_table_path


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([(1, 2.0)], "trip_id bigint, trip_distance double")
    with pytest.raises(cleaning.MissingColumnsError) as err:
        cleaning.select_trip_columns(df)
    missing = err.value.missing
    assert set(missing) == set(SOURCE_COLUMNS) - {"trip_distance"}
    for name in missing:
        assert name in str(err.value)


def test_column_names_match_case_exactly(spark):
    cols = [c.lower() if c == "PULocationID" else c for c in ["trip_id", *SOURCE_COLUMNS]]
    df = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in cols))
    with pytest.raises(cleaning.MissingColumnsError, match="PULocationID"):
        cleaning.select_trip_columns(df)


@pytest.mark.parametrize("name", ["trip_columns", "complete_trips", "trip_features", "valid_trips", "clean_trips"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaning_steps_match_sql(spark, name, scale):
    from oracle import data_root

    folder = str(data_root() / scale)
    assert_matches(getattr(queries, name)(spark, folder), folder, name)


def test_clean_counts_at_smallest_scale(spark, sf001):
    clean = queries.clean_trips(spark, sf001)
    assert tuple(clean.columns) == CLEAN_COLUMNS
    assert clean.filter(F.col("trip_distance_bucket").isNull()).count() == 0
    assert clean.select(F.min("pickup_day_of_week"), F.max("pickup_day_of_week")).first() == (1, 7)


def test_nulls_in_optional_columns_keep_the_row(spark):
    t0 = dt.datetime(2025, 6, 2, 8, 0)
    t1 = dt.datetime(2025, 6, 2, 8, 20)
    row = {f.name: None for f in RAW_TRIP_SCHEMA.fields}
    row.update(
        trip_id=1, VendorID=1, tpep_pickup_datetime=t0, tpep_dropoff_datetime=t1, passenger_count=1,
        trip_distance=5.0, payment_type=1, fare_amount=20.0, total_amount=25.0, extra=0.0, mta_tax=0.5,
        improvement_surcharge=1.0,
    )
    df = spark.createDataFrame([tuple(row[f.name] for f in RAW_TRIP_SCHEMA.fields)], RAW_TRIP_SCHEMA)
    assert cleaning.clean_trips(df).count() == 1
    for required in ["tpep_dropoff_datetime", "passenger_count", "payment_type", "total_amount"]:
        broken = df.withColumn(required, F.lit(None).cast(df.schema[required].dataType))
        assert cleaning.clean_trips(broken).count() == 0, required


def test_source_bounds_reach_the_parquet_scan(spark, sf01):
    raw = read_trips(spark, trip_table_path(sf01, "yellow_trips"))
    pushed = inspect.pushed_filters(cleaning.clean_trips(raw))
    for expected in [
        "GreaterThan(trip_distance,0.0)",
        "LessThanOrEqual(trip_distance,100.0)",
        "GreaterThanOrEqual(passenger_count,1)",
        "LessThanOrEqual(fare_amount,500.0)",
        "LessThanOrEqual(total_amount,1000.0)",
        "IsNotNull(payment_type)",
    ]:
        assert expected in pushed, expected


def test_clean_scan_reads_only_needed_columns(spark, sf01):
    raw = read_trips(spark, trip_table_path(sf01, "yellow_trips"))
    (schema,) = inspect.read_schemas(cleaning.clean_trips(raw).select("pickup_hour"))
    assert "VendorID" not in schema and "cbd_congestion_fee" not in schema and "tip_amount" not in schema


@pytest.mark.parametrize(
    "elapsed,kept",
    [
        (dt.timedelta(minutes=180), True),
        (dt.timedelta(minutes=180, microseconds=1), False),
        (dt.timedelta(0), False),
        (dt.timedelta(microseconds=1), False),
        (dt.timedelta(minutes=2), True),
        (dt.timedelta(minutes=-2), False),
    ],
)
def test_duration_bounds_at_microsecond_precision(spark, elapsed, kept):
    t0 = dt.datetime(2025, 3, 9, 1, 30)
    # A 1-microsecond trip is in the duration range but far too fast, so only
    # the 2-minute and 180-minute cases pass every rule; distance and fare keep
    # their speed and fare per mile inside the ranges.
    miles = 0.5 if elapsed <= dt.timedelta(minutes=2) else 20.0
    fare = 10.0 if miles < 1 else 40.0
    row = {f.name: None for f in RAW_TRIP_SCHEMA.fields}
    row.update(
        trip_id=1, VendorID=1, tpep_pickup_datetime=t0, tpep_dropoff_datetime=t0 + elapsed, passenger_count=1,
        trip_distance=miles, payment_type=1, fare_amount=fare, total_amount=fare + 2, extra=0.0, mta_tax=0.5,
        improvement_surcharge=1.0,
    )
    df = spark.createDataFrame([tuple(row[f.name] for f in RAW_TRIP_SCHEMA.fields)], RAW_TRIP_SCHEMA)
    feats = cleaning.add_trip_features(cleaning.select_trip_columns(df))
    generic = feats.filter(cleaning.validity_condition(DEFAULT_RULES)).count()
    fast = cleaning.clean_trips(df).count()
    assert fast == generic == (1 if kept else 0)
