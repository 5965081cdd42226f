"""Streaming demand per pickup zone by event time: hourly counts and spells of unbroken demand.

Both jobs count an event once, with the values of its first delivery, and can be stopped and
called again with the same folder: they go on where they stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.streaming.deliveries import first_delivery_changes
from fareline.streaming.log import TriggerLog, committed_triggers

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def _net(*keys: str):
    """Add up the changes per key and drop what has been taken back."""

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("change").alias("change")).where("change != 0")

    return combine


def _drain(changes: DataFrame, checkpoint: str, write) -> None:
    query = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream query failed: {query.exception()}")


def _demand_log(out_dir: str) -> TriggerLog:
    return TriggerLog(f"{out_dir}/demand", "hour_micros long, PULocationID int, change long", _net("hour_micros", "PULocationID"))


def run_zone_demand(events: DataFrame, out_dir: str) -> None:
    """Count the available events of a stream per clock hour (UTC) and pickup zone.

    No event is too late to count. Each trigger stores sums per hour and zone, not events.
    Events without a zone are left out.
    """
    log = _demand_log(out_dir)

    def write(batch: DataFrame, trigger: int) -> None:
        hour = F.col("event_micros") - F.pmod("event_micros", F.lit(HOUR))
        log.add(batch.where("PULocationID is not null").select(hour.alias("hour_micros"), "PULocationID", F.col("change").cast("long")), trigger)

    _drain(first_delivery_changes(events), f"{out_dir}/checkpoint", write)


def read_zone_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    """Counted events per event_hour and PULocationID, as of the last completed trigger."""
    rows = _demand_log(out_dir).read(spark, committed_triggers(spark, f"{out_dir}/checkpoint"))
    return rows.select(F.timestamp_micros("hour_micros").alias("event_hour"), "PULocationID", F.col("change").alias("trip_count"))


def _burst_log(out_dir: str, name: str) -> TriggerLog:
    keys = {"counted": ("PULocationID", "event_micros"), "set_aside": ("event_id", "event_micros", "micro_batch_id", "PULocationID")}[name]
    types = {"event_id": "long", "event_micros": "long"}
    schema = ", ".join(f"{k} {types.get(k, 'int')}" for k in keys)
    return TriggerLog(f"{out_dir}/{name}", f"{schema}, change long", _net(*keys))


def too_late_or_early(first_batch: str, batch_minutes: int, max_hours: int) -> Column:
    """Whether a delivery closed before its event happened or more than ``max_hours`` after it."""
    closed = F.unix_micros(F.lit(first_batch).cast("timestamp")) + (F.col("micro_batch_id").cast("long") + 1) * (batch_minutes * MINUTE)
    delay = closed - F.col("event_micros")
    return (delay < 0) | (delay > max_hours * HOUR)


def run_demand_bursts(
    events: DataFrame, out_dir: str, first_batch: str = "2025-03-03 00:00:00Z", batch_minutes: int = 10, max_hours: int = 24
) -> None:
    """Store the available events of a stream that count for bursts, and those set aside.

    An event is set aside if its first delivery closed before it happened, or more than
    ``max_hours`` after it. Delivery 0 collects arrivals from ``first_batch`` on.
    """
    counted, aside = _burst_log(out_dir, "counted"), _burst_log(out_dir, "set_aside")

    def write(batch: DataFrame, trigger: int) -> None:
        batch = batch.withColumn("change", F.col("change").cast("long")).persist()
        late = too_late_or_early(first_batch, batch_minutes, max_hours)
        try:
            aside.add(batch.where(late).select("event_id", "event_micros", "micro_batch_id", "PULocationID", "change"), trigger)
            counted.add(batch.where(~late & F.col("PULocationID").isNotNull()).select("PULocationID", "event_micros", "change"), trigger)
        finally:
            batch.unpersist()

    _drain(first_delivery_changes(events), f"{out_dir}/checkpoint", write)


def demand_bursts(counted: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Longest runs of a zone's events in which each follows the one before within ``gap_minutes``.

    ``counted`` holds PULocationID, event_micros and change (how many events). Events in one
    slice as long as the gap belong to one burst in any case. They are added up first, so the
    busiest zone is one row per slice of time when its slices are put in order.
    """
    gap = gap_minutes * MINUTE
    slices = counted.groupBy("PULocationID", F.floor(F.col("event_micros") / gap).alias("slice")).agg(
        F.min("event_micros").alias("first"), F.max("event_micros").alias("last"), F.sum("change").alias("n")
    )
    in_order = Window.partitionBy("PULocationID").orderBy("slice")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    numbered = slices.withColumn("begins", begins.cast("int")).withColumn("burst", F.sum("begins").over(in_order))
    found = numbered.groupBy("PULocationID", "burst").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("event_count"))
    return found.select(
        "PULocationID", F.timestamp_micros("first").alias("burst_start"), F.timestamp_micros("last").alias("burst_end"), "event_count"
    )


def read_demand_bursts(spark: SparkSession, out_dir: str, gap_minutes: int = 5) -> DataFrame:
    """The bursts among all events counted up to the last completed trigger, open ones included."""
    triggers = committed_triggers(spark, f"{out_dir}/checkpoint")
    return demand_bursts(_burst_log(out_dir, "counted").read(spark, triggers), gap_minutes)


def read_set_aside(spark: SparkSession, out_dir: str) -> DataFrame:
    """The events that came too late or too early to count, with their first delivery."""
    rows = _burst_log(out_dir, "set_aside").read(spark, committed_triggers(spark, f"{out_dir}/checkpoint"))
    return rows.select("event_id", F.timestamp_micros("event_micros").alias("event_timestamp"), "micro_batch_id", "PULocationID")
