"""Structured Streaming over delivered trip events.

Events arrive as files, one or more per delivery batch (``micro_batch_id``).
The jobs here read them with a declared schema, enrich each row with the same
column expressions as the batch path, and keep two results:

* a running summary per period of the day, held by Spark's stateful
  aggregation in the checkpoint (at most five keys, so complete output mode
  needs no watermark), and
* a per-delivery log (:mod:`fareline.streaming.log`). Each trigger adds the
  partial sums of the deliveries it saw, replacing them if it is replayed after a
  failure; reading the log sums the partials per delivery. A delivery is therefore
  counted once however the files are grouped into triggers, and a restart from the
  checkpoint neither repeats nor skips one.

Averages are rounded only when results are read, so partial sums stay exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.features import estimated_duration, estimated_fare, pickup_period, round_half_up
from fareline.schema import TRIP_EVENT_SCHEMA
from fareline.streaming.log import TriggerLog, committed_triggers


# Files count as new whatever their age: a delivery may land long after it was written.
MAX_FILE_AGE = "36500d"


def read_trip_stream(
    spark: SparkSession,
    path: str,
    schema=TRIP_EVENT_SCHEMA,
    files_per_trigger: int = 1,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Stream Parquet event files under ``path`` (searched recursively), oldest first,
    at most ``files_per_trigger`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def enrich_trip_stream(events: DataFrame) -> DataFrame:
    """Add estimated duration, estimated fare and pickup period to each event (stateless).

    Calendar columns are used as delivered, not recomputed from the timestamp.
    """
    with_duration = events.withColumn(
        "trip_duration_minutes", estimated_duration("trip_distance", "pickup_hour")
    )
    return with_duration.withColumns(
        {
            "estimated_fare": estimated_fare("trip_distance", "trip_duration_minutes", "is_weekend"),
            "pickup_period": pickup_period("pickup_hour"),
        }
    )


def running_period_state(enriched: DataFrame) -> DataFrame:
    """Cumulative count and averages per period; a stateful aggregate when ``enriched`` streams."""
    return enriched.groupBy("pickup_period").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("estimated_fare").alias("avg_estimated_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def finish_period_summary(state: DataFrame) -> DataFrame:
    """Round the running averages and order by count descending, then period."""
    return state.select(
        "pickup_period",
        F.col("trip_count").cast("bigint").alias("trip_count"),
        round_half_up("avg_estimated_fare").alias("avg_estimated_fare"),
        round_half_up("avg_distance").alias("avg_distance"),
        round_half_up("avg_duration_minutes").alias("avg_duration_minutes"),
    ).orderBy(F.col("trip_count").desc(), F.col("pickup_period").asc())


def running_period_summary(enriched: DataFrame) -> DataFrame:
    """The running summary computed at once over a bounded table of enriched events."""
    return finish_period_summary(running_period_state(enriched))


def _partials(enriched: DataFrame) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("estimated_fare").alias("fare_sum"),
        F.count("estimated_fare").alias("fare_n"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_n"),
    ]


def delivery_partials(enriched: DataFrame) -> DataFrame:
    """Per delivery batch: row count and the sums and counts behind its averages."""
    return enriched.groupBy("micro_batch_id").agg(*_partials(enriched))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Add up the partial sums of each delivery."""
    sums = ("trip_count", "fare_sum", "fare_n", "distance_sum", "distance_n")
    return partials.groupBy("micro_batch_id").agg(*[F.sum(c).alias(c) for c in sums])


def micro_batch_summary_from_partials(partials: DataFrame) -> DataFrame:
    """Per delivery batch, ascending: trip_count, avg_estimated_fare, avg_distance."""
    return merge_partials(partials).select(
        F.col("micro_batch_id").cast("int").alias("micro_batch_id"),
        F.col("trip_count").cast("bigint").alias("trip_count"),
        round_half_up(F.try_divide(F.col("fare_sum"), F.col("fare_n").cast("double"))).alias("avg_estimated_fare"),
        round_half_up(F.try_divide(F.col("distance_sum"), F.col("distance_n").cast("double"))).alias("avg_distance"),
    ).orderBy("micro_batch_id")


def micro_batch_summary(enriched: DataFrame) -> DataFrame:
    """Per-delivery summary computed at once over a bounded table of enriched events."""
    return micro_batch_summary_from_partials(delivery_partials(enriched))


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoints and results."""

    root: str

    @property
    def summary_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/summary"

    @property
    def log_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/log"

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"

    @property
    def log(self) -> str:
        return f"{self.root}/log"


def _write_state(paths: StreamPaths):
    """Each trigger stores the complete state (at most five rows) in a folder named
    after its batch id; an earlier summary is never removed while a newer one is
    being written, and a replayed trigger rewrites only its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{paths.summary}/batch_id={batch_id}")

    return write


def _delivery_log(paths: StreamPaths) -> TriggerLog:
    return TriggerLog(paths.log, PARTIALS_SCHEMA, merge_partials)


def _write_log(paths: StreamPaths):
    def write(batch: DataFrame, batch_id: int) -> None:
        _delivery_log(paths).add(delivery_partials(batch), batch_id)

    return write


def stream_session(spark: SparkSession, state_partitions: int = 4) -> SparkSession:
    """A child session (same cluster, own settings) whose stateful queries keep their
    state in ``state_partitions`` partitions. The running summary has at most five
    keys, so a few state partitions avoid thousands of near-empty state-store tasks
    per trigger; the width is fixed by a checkpoint's first run."""
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            child.conf.set(key, value)
    child.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return child


def start_trip_stream_summaries(events: DataFrame, paths: StreamPaths) -> list[StreamingQuery]:
    """Start the running-summary and per-delivery-log queries; both drain what is
    available now and stop. The state store is as wide as the events' session
    shuffle setting (see :func:`stream_session`)."""
    enriched = enrich_trip_stream(events)
    state_query = (
        running_period_state(enriched)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", paths.summary_checkpoint)
        .foreachBatch(_write_state(paths))
        .trigger(availableNow=True)
        .start()
    )
    log_query = (
        enriched.writeStream.outputMode("append")
        .option("checkpointLocation", paths.log_checkpoint)
        .foreachBatch(_write_log(paths))
        .trigger(availableNow=True)
        .start()
    )
    return [state_query, log_query]


def run_trip_stream_summaries(events: DataFrame, paths: StreamPaths) -> None:
    """Drain the available deliveries through both queries, wait for both, and
    raise if either failed."""
    queries = start_trip_stream_summaries(events, paths)
    for query in queries:
        query.awaitTermination()
    failures = [str(q.exception()) for q in queries if q.exception() is not None]
    if failures:
        raise RuntimeError("stream query failed: " + "; ".join(failures))


STATE_SCHEMA = "pickup_period string, trip_count bigint, avg_estimated_fare double, avg_distance double, avg_duration_minutes double"
PARTIALS_SCHEMA = (
    "micro_batch_id int, trip_count bigint, fare_sum double, fare_n bigint, distance_sum double, distance_n bigint"
)


def read_period_summary(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The running summary as of the last completed trigger (no rows before the first)."""
    triggers = committed_triggers(spark, paths.summary_checkpoint)
    if not triggers:
        return finish_period_summary(spark.createDataFrame([], STATE_SCHEMA))
    return finish_period_summary(spark.read.schema(STATE_SCHEMA).parquet(f"{paths.summary}/batch_id={triggers - 1}"))


def read_delivery_log(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The per-delivery summary from the durable log (no rows before the first trigger)."""
    return micro_batch_summary_from_partials(_delivery_log(paths).read(spark, committed_triggers(spark, paths.log_checkpoint)))


def sink_stream(df: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to a Parquet folder with Spark's exactly-once file sink, draining
    what is available now."""
    query = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream query failed: {query.exception()}")


def run_record(micro_batches: DataFrame, summary: DataFrame) -> DataFrame:
    """One-row run record: total_events, micro_batch_count and both tables as ordered arrays.

    The arrays hold one entry per delivery batch and per period, so the record
    grows with the number of deliveries, not with the number of events.
    """
    batches = micro_batches.agg(
        F.sum("trip_count").cast("bigint").alias("total_events"),
        F.count(F.lit(1)).cast("bigint").alias("micro_batch_count"),
        F.sort_array(
            F.collect_list(F.struct("micro_batch_id", "trip_count", "avg_estimated_fare", "avg_distance"))
        ).alias("micro_batches"),
    )
    periods = summary.agg(
        F.array_sort(
            F.collect_list(
                F.struct("pickup_period", "trip_count", "avg_estimated_fare", "avg_distance", "avg_duration_minutes")
            ),
            lambda a, b: F.when(a["trip_count"] > b["trip_count"], F.lit(-1))
            .when(a["trip_count"] < b["trip_count"], F.lit(1))
            .when(a["pickup_period"] < b["pickup_period"], F.lit(-1))
            .when(a["pickup_period"] > b["pickup_period"], F.lit(1))
            .otherwise(F.lit(0)),
        ).alias("summary")
    )
    return batches.select(
        F.coalesce("total_events", F.lit(0).cast("bigint")).alias("total_events"),
        "micro_batch_count",
        "micro_batches",
        periods.scalar().alias("summary"),
    )


RUN_RECORD_SCHEMA = (
    "total_events bigint, micro_batch_count bigint, "
    "micro_batches array<struct<micro_batch_id:int,trip_count:bigint,avg_estimated_fare:double,avg_distance:double>>, "
    "summary array<struct<pickup_period:string,trip_count:bigint,avg_estimated_fare:double,"
    "avg_distance:double,avg_duration_minutes:double>>"
)


@dataclass
class StreamResults:
    summary: DataFrame
    micro_batches: DataFrame
    record: DataFrame
    record_path: str


def trip_stream_summaries(
    spark: SparkSession, source: str, out_dir: str, files_per_trigger: int = 1, state_partitions: int = 4
) -> StreamResults:
    """Streaming job: drain the deliveries available under ``source`` through the
    running summary and the per-delivery log (resuming from ``out_dir``'s
    checkpoints if they exist), then store the run record as JSON."""
    events = read_trip_stream(stream_session(spark, state_partitions), source, files_per_trigger=files_per_trigger)
    paths = StreamPaths(out_dir)
    run_trip_stream_summaries(events, paths)
    summary = read_period_summary(spark, paths)
    log = read_delivery_log(spark, paths)
    record = run_record(log, summary)
    record_path = f"{out_dir}/run_record"
    record.coalesce(1).write.mode("overwrite").json(record_path)
    return StreamResults(summary, log, record, record_path)
