"""How far the values of streamed events have moved from those that a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(rows: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Rows per column (``feature``) and value, as ``name``. Null and NaN are one null value."""
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), number(c).alias("value")) for c in columns])
    return rows.select(F.inline(pairs)).groupBy("feature", "value").agg(F.count(F.lit(1)).alias(name))


def feature_drift(training: DataFrame, events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The largest distance between the two distributions of each column (Kolmogorov-Smirnov).

    Returns ``feature``, ``event_count`` (events with a value), ``null_count`` and ``drift``: the
    largest difference, over all numbers x, between the shares of values up to x. It is null if
    either side has no value. Rows are added up per value first, so what is put in order are the
    different values of a column: calendar parts, zones, or miles in hundredths.
    """
    sides = value_counts(training, columns, "trained").join(value_counts(events, columns, "seen"), ["feature", "value"], "full")
    sides = sides.fillna(0, ["trained", "seen"]).where("value is not null")
    in_order = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("feature")
    share = lambda c: F.try_divide(F.sum(c).over(in_order), F.sum(c).over(whole))
    apart = sides.select("feature", "seen", F.abs(share("trained") - share("seen")).alias("apart"))
    found = apart.groupBy("feature").agg(F.sum("seen").alias("event_count"), F.max("apart").alias("drift"))

    names = events.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    total = events.agg(F.count(F.lit(1)).alias("total"))
    known = names.join(found, "feature", "left").withColumn("event_count", F.coalesce("event_count", F.lit(0).cast("bigint")))
    return known.select("feature", "event_count", (total.scalar() - F.col("event_count")).alias("null_count"), "drift")
