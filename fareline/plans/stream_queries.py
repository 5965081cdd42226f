"""Named streaming queries over a data folder.

Each function takes ``(spark, data_dir)``, delivers the folder's ``trip_events`` as files
under the shared work folder and reads them as a stream. Jobs that keep a state deliver one
half first and are started again for the other, so they resume from their checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareline.models import regression
from fareline.plans.queries import fare_model_frame
from fareline.session import run_dir, spread
from fareline.sources.sinks import read_metrics
from fareline.sources.trips import trip_table_path
from fareline.streaming import demand, predictions, trips
from fareline.streaming.deliveries import deliver, deliver_in_halves

FILES_PER_TRIGGER = 4


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(trip_table_path(data_dir, "trip_events"))


def _summaries(spark: SparkSession, data_dir: str, name: str) -> trips.StreamResults:
    root = run_dir(spark, name)
    deliver(_events(spark, data_dir), f"{root}/deliveries")
    return trips.trip_stream_summaries(spark, f"{root}/deliveries", f"{root}/stream", FILES_PER_TRIGGER)


def _land(spark: SparkSession, data_dir: str, name: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    root = run_dir(spark, name)
    deliver(_events(spark, data_dir), f"{root}/deliveries")
    events = change(trips.read_trip_stream(spark, f"{root}/deliveries", files_per_trigger=FILES_PER_TRIGGER))
    trips.sink_stream(events, f"{root}/events", f"{root}/checkpoint")
    return spark.read.schema(events.schema).parquet(f"{root}/events")


def _resumed(spark: SparkSession, data_dir: str, name: str, run: Callable[[DataFrame, str], None]) -> str:
    """Run a job on the first half of the deliveries, then again on the rest; gives its folder."""
    root = run_dir(spark, name)
    source, out = f"{root}/deliveries", f"{root}/stream"
    deliver_in_halves(
        _events(spark, data_dir), source, lambda: run(trips.read_trip_stream(spark, source, files_per_trigger=FILES_PER_TRIGGER), out)
    )
    return out


def trip_stream_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per period, beside the per-delivery log and the stored run record."""
    return _summaries(spark, data_dir, "trip_stream_summaries").summary


def running_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of streamed trips per period of the day."""
    return _summaries(spark, data_dir, "running_period_summary").summary


def micro_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed trips, average estimated fare and distance per delivery."""
    return _summaries(spark, data_dir, "micro_batch_summary").micro_batches


def metrics_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run record of the stream job as stored in JSON and read back."""
    return read_metrics(spark, _summaries(spark, data_dir, "metrics_round_trip").record_path, trips.RUN_RECORD_SCHEMA)


def stream_restart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running period summary of a stream that was stopped mid-way and started again."""
    root = run_dir(spark, "stream_restart_summary")
    source, out = f"{root}/deliveries", f"{root}/stream"
    deliver_in_halves(_events(spark, data_dir), source, lambda: trips.trip_stream_summaries(spark, source, out, FILES_PER_TRIGGER))
    return trips.read_period_summary(spark, trips.StreamPaths(out))


def trip_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered event, taken in as a stream."""
    return _land(spark, data_dir, "trip_stream_ingest", lambda events: events)


def enriched_trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed events with estimated duration, estimated fare and pickup period."""
    return _land(spark, data_dir, "enriched_trip_stream", trips.enrich_trip_stream)


def streamed_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand per pickup zone by event time, each event counted once."""
    return demand.read_zone_demand(spark, _resumed(spark, data_dir, "streamed_zone_demand", demand.run_zone_demand))


def demand_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of unbroken demand per pickup zone by event time."""
    return demand.read_demand_bursts(spark, _resumed(spark, data_dir, "demand_bursts", demand.run_demand_bursts))


def streamed_fare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares of streamed events, predicted by the ridge model fitted on clean trips and stored."""
    model_path = f"{run_dir(spark, 'fare_model')}/model"
    regression.fit_fare_regression(spread(fare_model_frame(spark, data_dir))).write().save(model_path)
    out = _resumed(
        spark, data_dir, "streamed_fare_predictions", lambda events, folder: predictions.run_fare_predictions(events, model_path, folder)
    )
    return spark.read.schema("event_id bigint, micro_batch_id int, prediction double").parquet(f"{out}/predictions")
