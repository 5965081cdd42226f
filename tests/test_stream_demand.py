"""Streamed demand, bursts and predictions: any delivery order, restarts and merged logs."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from oracle import assert_matches
from pyspark.sql import functions as F

from fareline.models import prepare, regression
from fareline.plans import queries, stream_queries
from fareline.schema import FARE_FEATURES, TRIP_EVENT_SCHEMA
from fareline.streaming import deliveries, demand, log, predictions
from fareline.streaming.trips import read_trip_stream


@pytest.mark.parametrize("name", ["streamed_zone_demand", "demand_bursts", "trip_stream_summaries"])
def test_stream_query_matches_sql(spark, odd, name):
    assert assert_matches(getattr(stream_queries, name)(spark, odd), odd, "running_period_summary" if name.startswith("trip") else name) > 0


def made_up(spark, rows):
    """Made-up events: event, delivery, minutes after the first delivery opened, zone."""
    first = datetime(2025, 3, 3, tzinfo=timezone.utc)
    full = [(e, first + timedelta(minutes=m), b, 1.0, 1.0, 0, 2, 3, 0, z, 1) for e, b, m, z in rows]
    return spark.createDataFrame(full, TRIP_EVENT_SCHEMA)


EVENTS = [(1, 0, 5, 7), (2, 0, 9, 7), (3, 1, 14.5, 7), (5000, 3, 31, 7), (2, 2, 70, 8), (4, 2, 22, None), (4, 3, 22, 7), (6, 200, 100, 9), (7, 1, 90, 9)]


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 200), (200, 3, 2, 1, 0), (2, 0, 3, 200, 1)])
def test_first_delivery_counts_in_any_order(spark, scratch, order):
    """The stream stops after every delivery, however late the first one of an event turns up."""
    events = made_up(spark, EVENTS)
    for batch in order:
        deliveries.deliver(events.where(F.col("micro_batch_id") == batch), f"{scratch}/in", 1)
        stream = read_trip_stream(spark, f"{scratch}/in")
        demand.run_zone_demand(stream, f"{scratch}/demand")
        demand.run_demand_bursts(stream, f"{scratch}/bursts")
    counted = {(r.event_hour.hour, r.PULocationID): r.trip_count for r in demand.read_zone_demand(spark, f"{scratch}/demand").collect()}
    assert counted == {(0, 7): 4, (1, 9): 2}
    found = [(r.PULocationID, r.burst_start.minute, r.event_count) for r in demand.read_demand_bursts(spark, f"{scratch}/bursts").collect()]
    assert sorted(found) == [(7, 5, 2), (7, 14, 1), (7, 31, 1)]
    assert {r.event_id for r in demand.read_set_aside(spark, f"{scratch}/bursts").collect()} == {6, 7}


def test_gap_of_exactly_five_minutes_joins(spark):
    minute = 60_000_000
    rows = [(1, 4 * minute, 1), (1, 9 * minute, 2), (1, 14 * minute + 1, 1), (1, 14 * minute + 2, 1), (2, 0, 1)]
    found = demand.demand_bursts(spark.createDataFrame(rows, "PULocationID int, event_micros long, change long")).collect()
    assert sorted((r.PULocationID, r.event_count) for r in found) == [(1, 2), (1, 3), (2, 1)]


def test_merged_log_equals_all_triggers(spark, scratch):
    sums = log.TriggerLog(f"{scratch}/log", "k int, n long", lambda df: df.groupBy("k").agg(F.sum("n").alias("n")), fan_in=3)
    expected: dict[int, int] = defaultdict(int)
    for trigger in range(11):
        for _ in range(2):  # A trigger repeated after a failure replaces what it stored.
            sums.add(spark.createDataFrame([(trigger % 2, trigger), (5, 1)], "k int, n long"), trigger)
        expected[trigger % 2] += trigger
        expected[5] += 1
    assert sums.blocks(11) == [(0, 9), (9, 1), (10, 1)]
    assert {r.k: r.n for r in sums.read(spark, 11).collect()} == expected
    assert sums.read(spark, 0).count() == 0


def test_predictions_equal_the_model_at_once(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/trip_events.parquet")
    model = regression.fit_fare_regression(prepare.fare_model_frame(queries.clean(spark, sf001)))
    model.write().save(f"{scratch}/model")

    def run():
        predictions.run_fare_predictions(read_trip_stream(spark, f"{scratch}/in", files_per_trigger=3), f"{scratch}/model", f"{scratch}/out")

    deliveries.deliver_in_halves(events, f"{scratch}/in", run)
    found = spark.read.parquet(f"{scratch}/out/predictions")
    assert found.count() == events.count()
    expected = predictions.predict_event_fares(events, model)
    assert found.exceptAll(expected).count() == 0
    known = [c for c in FARE_FEATURES if c in events.columns]
    complete = F.greatest(*[F.col(c).isNull().cast("int") for c in known]) == 0
    assert found.where("prediction is not null").count() == events.where(complete).count()
