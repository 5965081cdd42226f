"""Route and zone reports and the screening of raw trips against their DuckDB statements."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from oracle import assert_matches
from pyspark.sql import functions as F

from fareline.operators import routes, screening
from fareline.plans import jobs, queries
from fareline.schema import RAW_TRIP_SCHEMA

NAMES = ["route_travel_times", "latest_comparable_fare", "trips_in_progress", "zone_vehicle_balance", "screen_raw_trips"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches(getattr(queries, name)(spark, data_dir), data_dir, name) > 0


def made_up(spark, trips):
    """Made-up clean trips: id, zones, start and minutes after midnight of 2025-03-03, fare."""
    day = datetime(2025, 3, 3)
    rows = [(i, a, b, day + timedelta(minutes=s), day + timedelta(minutes=s + n), f) for i, a, b, s, n, f in trips]
    return spark.createDataFrame(
        rows,
        "trip_id bigint, PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double",
    )


@pytest.mark.parametrize("slice_of", ["hour", "day"])
def test_comparable_trip_of_ties_and_earlier_slices(spark, slice_of):
    trips = [(1, 7, 8, 0, 10, 1.0), (3, 7, 8, 5, 5, 3.0), (2, 7, 8, 2, 8, 2.0), (4, 7, 8, 10, 5, 4.0), (5, 7, 8, 3000, 5, 5.0), (6, 8, 7, 4000, 5, 6.0), (7, None, 7, 4000, 5, 7.0)]
    found = {r.trip_id: r.comparable_trip_id for r in routes.latest_comparable_fare(made_up(spark, trips), slice_of).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3, 5: 4, 6: None, 7: None}


def test_busiest_moment_across_midnight(spark):
    trips = [(1, 7, 8, 1430, 20, 1.0), (2, 7, 8, 1435, 10, 1.0), (3, 7, 8, 1445, 10, 1.0), (4, 7, 8, 1420, 20, 1.0), (5, 9, 8, 1430, 10, 1.0)]
    found = [(r.PULocationID, r.service_date.day, r.peak_trips, r.peak_time.strftime("%H:%M")) for r in routes.trips_in_progress(made_up(spark, trips)).collect()]
    assert sorted(found) == [(7, 3, 3, "23:55"), (7, 4, 2, "00:00"), (9, 3, 1, "23:50")]


def test_every_trip_is_accepted_or_quarantined(spark, odd, scratch):
    raw = queries.raw_trips(spark, odd)
    job = jobs.run_screening(raw, scratch)
    accepted, quarantined = job.outputs["accepted"], job.outputs["quarantined"]
    assert accepted.columns == queries.clean(spark, odd).columns
    assert quarantined.columns == [*raw.columns, "reasons", "original_trip_id"]
    assert accepted.select("trip_id").intersect(quarantined.select("trip_id")).count() == 0
    assert accepted.count() + quarantined.count() == raw.count()
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_repeats_with_nulls_and_nan(spark):
    """Made-up records that are equal but for their id, nulls and NaN included."""
    row = lambda i, flag, fare: (i, 1, *[None] * 5, flag, *[None] * 3, fare, *[None] * 9)
    trips = [row(5, "N", float("nan")), row(3, "N", float("nan")), row(4, "n", float("nan")), row(6, None, 0.0), row(7, None, -0.0), row(8, "N", float("nan"))]
    found = screening.repeated_trips(spark.createDataFrame(trips, RAW_TRIP_SCHEMA)).collect()
    assert {(r.trip_id, r.original_trip_id) for r in found} == {(5, 3), (8, 3), (7, 6)}


def test_search_for_repeats_leaves_whole_trips_in_place(spark, sf01, scratch):
    """Whole trips are neither grouped nor shuffled to find the few that may be repeats."""
    raw = queries.raw_trips(spark, sf01)
    search = screening.shared_fingerprints(raw)
    grouped = [line for line in search._jdf.queryExecution().executedPlan().toString().splitlines() if "HashAggregate(" in line]
    assert grouped and not any("fare_amount" in line for line in grouped)
    search.write.parquet(f"{scratch}/shared")
    found = screening.repeated_trips(raw, shared=spark.read.parquet(f"{scratch}/shared"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi, BuildRight" in plan
    assert found.exceptAll(screening.repeated_trips(raw)).count() == 0 and found.count() > 0


def test_equal_fingerprints_of_different_trips(spark):
    """Made-up records whose hashes agree because a null leaves a hash as it is; they differ, so none is a repeat."""
    row = lambda i, tip, toll: (i, *[None] * 13, tip, toll, *[None] * 5)
    trips = spark.createDataFrame([row(1, 2.0, None), row(2, None, 2.0), row(3, None, 2.0)], RAW_TRIP_SCHEMA)
    assert screening.shared_fingerprints(trips).count() == 1
    assert [tuple(r) for r in screening.repeated_trips(trips).collect()] == [(3, 2)]
