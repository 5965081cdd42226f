"""Readers and writers: errors, round trips, single-file reports and CSV fidelity."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import shutil

import pytest
from oracle import assert_matches, spark_rows
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators import quality
from fareline.plans import jobs, queries
from fareline.schema import CLEAN_COLUMNS, RAW_TRIP_SCHEMA
from fareline.sources import sinks
from fareline.sources.trips import read_clean, read_trips, trip_table_path


def test_no_matching_file_is_an_error(spark, sf001):
    with pytest.raises(FileNotFoundError):
        read_trips(spark, sf001, "yellow_tripdata_2031-*.parquet")
    with pytest.raises(FileNotFoundError):
        read_trips(spark, f"{sf001}/no_such_folder")


def test_pattern_selects_files(spark, sf001):
    df = read_trips(spark, sf001, "yellow_trips.parquet")
    assert df.count() == 3000 and df.schema == spark.read.parquet(trip_table_path(sf001)).schema


def test_conflicting_column_types_fail(spark, scratch):
    spark.createDataFrame([(1, 2)], "trip_id bigint, passenger_count int").write.parquet(f"{scratch}/t")
    spark.createDataFrame([(2, "x")], "trip_id bigint, passenger_count string").write.mode("append").parquet(f"{scratch}/t")
    with pytest.raises(Exception, match="(?i)merge"):
        read_trips(spark, f"{scratch}/t").collect()


def test_file_names_come_back_as_stored(spark, sf001, scratch):
    names = ["trips 2025-01.parquet", "50%.parquet", "a+b.parquet"]
    os.makedirs(f"{scratch}/in")
    for name in names:
        shutil.copy(trip_table_path(sf001), f"{scratch}/in/{name}")
    found = quality.retention_by_file(read_trips(spark, f"{scratch}/in")).collect()
    assert sorted(r.file_name for r in found) == sorted(names) and all(r.raw_rows == 3000 for r in found)


def test_table_without_kept_rows(spark, sf001, scratch):
    none = read_trips(spark, trip_table_path(sf001)).where("false")
    result = jobs.run_processing(none, f"{scratch}/out").result.first()
    assert result.raw_rows == 0 and result.clean_rows == 0 and result.retention_rate is None
    stored = read_clean(spark, f"{scratch}/out/clean_trips")
    assert stored.count() == 0 and tuple(stored.columns) == CLEAN_COLUMNS


def test_read_raw_trips_matches_sql(spark, sf01):
    assert_matches(queries.read_raw_trips(spark, sf01), sf01, "raw_trips")


def test_clean_table_round_trip_by_month(spark, sf01, scratch):
    clean = queries.clean_trips(spark, sf01)
    path = f"{scratch}/clean"
    sinks.write_partitioned(clean, path)
    sinks.write_partitioned(clean, path)
    back = read_clean(spark, path)
    assert tuple(back.columns) == CLEAN_COLUMNS
    assert back.schema == clean.schema
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    march = read_clean(spark, path).filter(F.col("pickup_month") == 3)
    assert march.count() == clean.filter(F.col("pickup_month") == 3).count()
    assert len(glob.glob(f"{path}/pickup_month=*")) == 12
    chosen = read_clean(spark, path, ["fare_amount", "trip_id", "pickup_month"])
    assert chosen.columns == ["trip_id", "fare_amount", "pickup_month"]


def test_missing_clean_path_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_clean(spark, f"{scratch}/nothing_here")


def test_report_csv_is_one_headed_file(spark, sf01, scratch):
    report = queries.trips_by_hour(spark, sf01)
    path = f"{scratch}/report"
    sinks.write_report_csv(report, path)
    sinks.write_report_csv(report, path)
    files = glob.glob(f"{path}/*.csv")
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.readline().strip() == ",".join(report.columns)
    assert spark_rows(sinks.read_csv(spark, path, report.schema)) == spark_rows(report)


def test_csv_export_keeps_every_value(spark, scratch):
    t = dt.datetime(2025, 2, 3, 4, 5, 6, 789012)
    base = {f.name: None for f in RAW_TRIP_SCHEMA.fields}
    rows = [
        dict(base, trip_id=1, VendorID=2, tpep_pickup_datetime=t, fare_amount=float("nan"), store_and_fwd_flag=" N"),
        dict(base, trip_id=2, VendorID=1, tpep_dropoff_datetime=t, fare_amount=-5.25, store_and_fwd_flag="y "),
        dict(base, trip_id=3, VendorID=7, store_and_fwd_flag=""),
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in RAW_TRIP_SCHEMA.fields) for r in rows], RAW_TRIP_SCHEMA)
    df.write.parquet(f"{scratch}/in/yellow_tripdata_2025-02.parquet")
    raw = spark.read.parquet(f"{scratch}/in/yellow_tripdata_2025-02.parquet")
    counts = sinks.parquet_to_csv(raw, f"{scratch}/csv").collect()
    assert len(counts) == len(raw.inputFiles()) and sum(r.row_count for r in counts) == 3
    with_stem = T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField("file_stem", T.StringType())])
    back = sinks.read_csv(spark, f"{scratch}/csv", with_stem).drop("file_stem")
    got = {r.trip_id: r for r in back.collect()}
    assert got[1].tpep_pickup_datetime == t and math.isnan(got[1].fare_amount)
    assert got[1].store_and_fwd_flag == " N" and got[2].store_and_fwd_flag == "y "
    assert got[2].fare_amount == -5.25 and got[2].tpep_pickup_datetime is None
    assert got[3].VendorID == 7


def test_trips_to_csv_round_trip(spark, sf001):
    counts = queries.trips_to_csv(spark, sf001).collect()
    assert [(r.file_stem, r.row_count) for r in counts] == [("yellow_trips", 3000)]


def test_metrics_round_trip(spark, scratch):
    schema = "a bigint, b double, c array<struct<k:int,v:double>>"
    rec = spark.createDataFrame([(3, 0.1 + 0.2, [(1, 1 / 3), (2, 2.5e-17)])], schema)
    sinks.write_metrics(rec, f"{scratch}/m")
    sinks.write_metrics(rec, f"{scratch}/m")
    back = sinks.read_metrics(spark, f"{scratch}/m", rec.schema)
    assert back.collect() == rec.collect()


def test_preview_export_and_schema_profile(spark, sf001):
    profile = queries.trip_file_preview(spark, sf001).collect()
    assert [r.column for r in profile] == [f.name for f in RAW_TRIP_SCHEMA.fields]
    assert profile[0].dtype == "bigint" and profile[2].dtype == "timestamp_ntz"
    assert all(r.row_count == 3000 for r in profile)


def test_materialize_writes_monday_weekdays(spark, sf001, scratch):
    from fareline.plans import jobs

    raw = queries.raw_trips(spark, sf001)
    out = jobs.materialize_clean(raw, f"{scratch}/clean").collect()
    stored = spark.read.parquet(f"{scratch}/clean")
    assert tuple(stored.columns) == CLEAN_COLUMNS
    assert stored.agg(F.min("pickup_day_of_week"), F.max("pickup_day_of_week")).first() == (0, 6)
    assert sum(r.clean_rows for r in out) == stored.count() == queries.clean_trips(spark, sf001).count()
    assert all(f.endswith(".snappy.parquet") for f in os.listdir(f"{scratch}/clean") if f.endswith(".parquet"))
    jobs.materialize_clean(raw.limit(0), f"{scratch}/empty")
    empty = spark.read.parquet(f"{scratch}/empty")
    assert empty.count() == 0 and tuple(empty.columns) == CLEAN_COLUMNS


def test_export_preview_writes_first_rows_in_full(spark, sf001, scratch):
    raw = queries.raw_trips(spark, sf001)
    sinks.export_preview(raw.repartition(4), f"{scratch}/preview", 7)
    files = glob.glob(f"{scratch}/preview/*.csv")
    assert len(files) == 1
    back = sinks.read_csv(spark, f"{scratch}/preview", raw.schema).collect()
    expected = raw.orderBy("trip_id").limit(7).collect()
    assert [r.trip_id for r in back] == [r.trip_id for r in expected]
    assert [r.tpep_pickup_datetime for r in back] == [r.tpep_pickup_datetime for r in expected]
