"""Structured Streaming: hand-worked summaries, batch equality, restart and the run record."""

from __future__ import annotations

import os
import time
from datetime import datetime

from pyspark.sql import functions as F

from fareline.schema import TRIP_EVENT_SCHEMA
from fareline.sources.sinks import read_metrics
from fareline.streaming import trips as st


def stage(spark, rows_df, dst, first=None, last=None):
    """Write one file per delivery batch, with file times in batch order."""
    df = rows_df
    if first is not None:
        df = df.filter(F.col("micro_batch_id") >= first)
    if last is not None:
        df = df.filter(F.col("micro_batch_id") <= last)
    df.withColumn("delivery", F.col("micro_batch_id")).repartition("delivery").write.mode("append").partitionBy(
        "delivery"
    ).parquet(dst)
    base = time.time() - 3600
    for folder in os.listdir(dst):
        if folder.startswith("delivery="):
            b = int(folder.split("=")[1])
            for f in os.listdir(f"{dst}/{folder}"):
                os.utime(f"{dst}/{folder}/{f}", (base + b, base + b))


def test_summaries_of_a_few_events(spark, scratch):
    """Made-up events whose summaries are worked out by hand: minutes are 4 x miles + hour mod 5 + 3,
    the fare is 3 + 2.65 x miles + 0.35 x minutes, with 1.25 more on weekends."""
    rows = [
        # event, batch, miles, hour, weekend -> minutes, fare
        (1, 0, 1.0, 6, 0),  # 8.0, 8.45
        (2, 0, 3.0, 9, 0),  # 19.0, 17.60
        (3, 1, 2.0, 22, 1),  # 13.0, 14.10
    ]
    events = spark.createDataFrame(
        [(e, datetime(2025, 3, 3, h), b, 1.0, m, h, 2, 3, w, 10, 20) for e, b, m, h, w in rows], TRIP_EVENT_SCHEMA
    )
    stage(spark, events, f"{scratch}/in")
    res = st.trip_stream_summaries(spark, f"{scratch}/in", f"{scratch}/out", files_per_trigger=1)
    assert [tuple(r) for r in res.micro_batches.collect()] == [(0, 2, 13.03, 2.0), (1, 1, 14.1, 2.0)]
    assert [tuple(r) for r in res.summary.collect()] == [("morning", 2, 13.03, 2.0, 13.5), ("night", 1, 14.1, 2.0, 13.0)]


def _odd_events(spark, odd):
    """The odd events (nulls, redeliveries, late rows) regrouped into about a dozen
    deliveries so that staging writes few files."""
    events = spark.read.schema(TRIP_EVENT_SCHEMA).parquet(f"{odd}/trip_events.parquet")
    return events.withColumn("micro_batch_id", F.floor(F.col("micro_batch_id") / 100).cast("int"))


def test_stream_equals_batch_and_survives_restart(spark, odd, scratch):
    events = _odd_events(spark, odd)
    stage_all = f"{scratch}/all"
    stage(spark, events, stage_all)
    whole = st.trip_stream_summaries(spark, stage_all, f"{scratch}/whole", files_per_trigger=3)
    batch_summary = st.running_period_summary(st.enrich_trip_stream(events))
    batch_log = st.micro_batch_summary(st.enrich_trip_stream(events))
    assert whole.summary.collect() == batch_summary.collect()
    assert whole.micro_batches.collect() == batch_log.collect()

    ids = sorted(r[0] for r in events.select("micro_batch_id").distinct().collect())
    middle = ids[len(ids) // 2]
    src = f"{scratch}/halves"
    stage(spark, events, src, last=middle)
    st.trip_stream_summaries(spark, src, f"{scratch}/restart", files_per_trigger=2)
    stage(spark, events, src, first=middle + 1)
    again = st.trip_stream_summaries(spark, src, f"{scratch}/restart", files_per_trigger=2)
    assert again.summary.collect() == batch_summary.collect()
    assert again.micro_batches.collect() == batch_log.collect()
    # Running once more with nothing new changes nothing.
    idle = st.trip_stream_summaries(spark, src, f"{scratch}/restart", files_per_trigger=2)
    assert idle.summary.collect() == batch_summary.collect()


def test_run_record_round_trip(spark, odd, scratch):
    events = _odd_events(spark, odd)
    stage(spark, events, f"{scratch}/in")
    res = st.trip_stream_summaries(spark, f"{scratch}/in", f"{scratch}/out", files_per_trigger=4)
    back = read_metrics(spark, res.record_path, st.RUN_RECORD_SCHEMA).first()
    assert back.total_events == events.count()
    assert back.micro_batch_count == events.select("micro_batch_id").distinct().count()
    assert [tuple(b) for b in back.micro_batches] == [tuple(r) for r in res.micro_batches.collect()]
    assert [tuple(s) for s in back.summary] == [tuple(r) for r in res.summary.collect()]


def test_ingest_and_enrich_keep_every_delivered_row(spark, odd, scratch):
    events = _odd_events(spark, odd)
    stage(spark, events, f"{scratch}/in")
    stream = st.read_trip_stream(spark, f"{scratch}/in", files_per_trigger=5)
    st.sink_stream(st.enrich_trip_stream(stream), f"{scratch}/out", f"{scratch}/ckpt")
    back = spark.read.parquet(f"{scratch}/out")
    expected = st.enrich_trip_stream(events)
    assert back.count() == events.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    unknown = back.filter(F.col("pickup_hour").isNull())
    assert unknown.filter(F.col("pickup_period") != "unknown").count() == 0
    assert unknown.filter(F.col("estimated_fare").isNotNull()).count() == 0


def test_stream_with_no_deliveries_yet(spark, scratch):
    empty = spark.createDataFrame([], TRIP_EVENT_SCHEMA)
    empty.write.parquet(f"{scratch}/in/delivery=0")
    res = st.trip_stream_summaries(spark, f"{scratch}/in", f"{scratch}/out", files_per_trigger=1)
    assert res.summary.collect() == [] and res.micro_batches.collect() == []
    record = res.record.first()
    assert record.total_events == 0 and record.micro_batch_count == 0
