"""Grouped reports over clean trips, and report ordering and previews.

Each report is one hash aggregate: Spark computes partial aggregates inside
every scan task and shuffles only one row per group and task, so a hot key
(a busy zone or the evening peak) never concentrates raw rows in one task.
Averages and sums are rounded half away from zero to 2 places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.features import pickup_period, round_half_up


def _avg(column: str, alias: str) -> Column:
    return round_half_up(F.avg(column)).alias(alias)


def _trip_count() -> Column:
    return F.count(F.lit(1)).alias("trip_count")


def order_report(
    df: DataFrame, by: Sequence[str], descending: bool = False, count_column: str | None = None
) -> DataFrame:
    """Total order for a report.

    With ``count_column`` the rows are ordered by that count descending and the
    ``by`` keys ascending break ties; otherwise by the keys, ascending or not.
    """
    if count_column is not None:
        return df.orderBy(F.col(count_column).desc(), *[F.col(c).asc() for c in by])
    keys = [F.col(c).desc() if descending else F.col(c).asc() for c in by]
    return df.orderBy(*keys)


def preview(
    df: DataFrame, n: int = 20, columns: Sequence[str] | None = None, order_by: Sequence[str] | None = None
) -> DataFrame:
    """First ``n`` rows; deterministic only with ``order_by`` (a top-k, not a full sort)."""
    out = df.select(*columns) if columns else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def trips_by_hour(clean: DataFrame) -> DataFrame:
    """Demand, fare, duration and distance by pickup hour, ascending."""
    agg = clean.groupBy("pickup_hour").agg(
        _trip_count(),
        _avg("fare_amount", "avg_fare"),
        _avg("trip_duration_minutes", "avg_duration_minutes"),
        _avg("trip_distance", "avg_distance"),
    )
    return order_report(agg, ["pickup_hour"])


def payment_type_summary(clean: DataFrame) -> DataFrame:
    """Count, average total, tip and distance by payment type; largest count first."""
    agg = clean.groupBy("payment_type").agg(
        _trip_count(),
        _avg("total_amount", "avg_total_amount"),
        _avg("tip_amount", "avg_tip_amount"),
        _avg("trip_distance", "avg_distance"),
    )
    return order_report(agg, ["payment_type"], count_column="trip_count")


def distance_bucket_summary(clean: DataFrame) -> DataFrame:
    """Count, average fare and duration by distance bucket, alphabetical."""
    agg = clean.groupBy("trip_distance_bucket").agg(
        _trip_count(),
        _avg("fare_amount", "avg_fare"),
        _avg("trip_duration_minutes", "avg_duration_minutes"),
    )
    return order_report(agg, ["trip_distance_bucket"])


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Count, revenue, average total and distance by pickup month (year ignored)."""
    agg = clean.groupBy("pickup_month").agg(
        _trip_count(),
        round_half_up(F.sum("total_amount")).alias("total_revenue"),
        _avg("total_amount", "avg_total_amount"),
        _avg("trip_distance", "avg_distance"),
    )
    return order_report(agg, ["pickup_month"])


def weekend_bucket_summary(clean: DataFrame) -> DataFrame:
    """Count, average fare and duration by weekend flag and distance bucket."""
    agg = clean.groupBy("is_weekend", "trip_distance_bucket").agg(
        _trip_count(),
        _avg("fare_amount", "avg_fare"),
        _avg("trip_duration_minutes", "avg_duration_minutes"),
    )
    return order_report(agg, ["is_weekend", "trip_distance_bucket"])


def pickup_period_summary(clean: DataFrame) -> DataFrame:
    """Count, average fare, distance and duration by period of the day; largest first."""
    agg = clean.groupBy(pickup_period("pickup_hour").alias("pickup_period")).agg(
        _trip_count(),
        _avg("fare_amount", "avg_fare"),
        _avg("trip_distance", "avg_distance"),
        _avg("trip_duration_minutes", "avg_duration_minutes"),
    )
    return order_report(agg, ["pickup_period"], count_column="trip_count")


REPORT_KEYS = {
    "trips_by_hour": ("pickup_hour",),
    "payment_type_summary": ("payment_type",),
    "distance_bucket_summary": ("trip_distance_bucket",),
    "monthly_revenue": ("pickup_month",),
    "weekend_bucket_summary": ("is_weekend", "trip_distance_bucket"),
}


def report_groups(clean: DataFrame) -> DataFrame:
    """Every group of the five trip reports from one scan of ``clean``.

    A single grouping-sets aggregate computes all groups at once (tasks
    pre-aggregate, so at most a few dozen rows per task are shuffled). The result
    has one row per report group, so callers may persist it cheaply.
    """
    keys = sorted({k for ks in REPORT_KEYS.values() for k in ks})
    sets = [[F.col(k) for k in ks] for ks in REPORT_KEYS.values()]
    return clean.groupingSets(sets, *[F.col(k) for k in keys]).agg(
        F.grouping_id().alias("_gid"),
        _trip_count(),
        F.avg("fare_amount").alias("_fare"),
        F.avg("trip_duration_minutes").alias("_duration"),
        F.avg("trip_distance").alias("_distance"),
        F.avg("total_amount").alias("_total"),
        F.avg("tip_amount").alias("_tip"),
        F.sum("total_amount").alias("_revenue"),
    )


def reports_from_groups(groups: DataFrame) -> dict[str, DataFrame]:
    """The five trip reports, each a filter and projection of :func:`report_groups`."""
    keys = sorted({k for ks in REPORT_KEYS.values() for k in ks})

    def gid(ks: tuple[str, ...]) -> int:
        return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in ks)

    def part(name: str) -> DataFrame:
        return groups.filter(F.col("_gid") == gid(REPORT_KEYS[name]))

    r = round_half_up
    return {
        "trips_by_hour": order_report(
            part("trips_by_hour").select(
                "pickup_hour", "trip_count", r("_fare").alias("avg_fare"),
                r("_duration").alias("avg_duration_minutes"), r("_distance").alias("avg_distance"),
            ),
            ["pickup_hour"],
        ),
        "payment_type_summary": order_report(
            part("payment_type_summary").select(
                "payment_type", "trip_count", r("_total").alias("avg_total_amount"),
                r("_tip").alias("avg_tip_amount"), r("_distance").alias("avg_distance"),
            ),
            ["payment_type"],
            count_column="trip_count",
        ),
        "distance_bucket_summary": order_report(
            part("distance_bucket_summary").select(
                "trip_distance_bucket", "trip_count", r("_fare").alias("avg_fare"),
                r("_duration").alias("avg_duration_minutes"),
            ),
            ["trip_distance_bucket"],
        ),
        "monthly_revenue": order_report(
            part("monthly_revenue").select(
                "pickup_month", "trip_count", r("_revenue").alias("total_revenue"),
                r("_total").alias("avg_total_amount"), r("_distance").alias("avg_distance"),
            ),
            ["pickup_month"],
        ),
        "weekend_bucket_summary": order_report(
            part("weekend_bucket_summary").select(
                "is_weekend", "trip_distance_bucket", "trip_count", r("_fare").alias("avg_fare"),
                r("_duration").alias("avg_duration_minutes"),
            ),
            ["is_weekend", "trip_distance_bucket"],
        ),
    }


def report_bundle(clean: DataFrame) -> dict[str, DataFrame]:
    """The five trip reports from one scan of ``clean`` (see :func:`report_groups`)."""
    return reports_from_groups(report_groups(clean))


def pickup_zone_summary(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue, average fare and distance per pickup zone, with the zone's names
    and its share of all trips; busiest first, ties by zone id.

    Trips are aggregated by zone id first (partial aggregates in every task, so a
    zone holding a large share of trips costs no more than any other), and only
    the per-zone rows, one per zone id, are joined to the zone lookup. Names are
    trimmed; trips whose zone is missing or unknown to the lookup keep null names.
    """
    per_zone = clean.groupBy("PULocationID").agg(
        _trip_count(),
        F.sum("total_amount").alias("_revenue"),
        F.avg("fare_amount").alias("_fare"),
        F.avg("trip_distance").alias("_distance"),
    )
    names = zones.select(
        F.col("LocationID").alias("PULocationID"),
        F.trim("Borough").alias("borough"),
        F.trim("Zone").alias("zone"),
        F.trim("service_zone").alias("service_zone"),
    )
    # The window spans the per-zone rows only (one per zone id), not the trips.
    everything = Window.partitionBy()
    joined = per_zone.join(names, "PULocationID", "left").select(
        "PULocationID",
        "borough",
        "zone",
        "service_zone",
        "trip_count",
        round_half_up("_revenue").alias("total_revenue"),
        round_half_up("_fare").alias("avg_fare"),
        round_half_up("_distance").alias("avg_distance"),
        (F.col("trip_count") / F.sum("trip_count").over(everything)).alias("trip_share"),
    )
    return order_report(joined, ["PULocationID"], count_column="trip_count")


def class_distribution(df: DataFrame, column: str) -> DataFrame:
    """Rows per class, largest first, ties by class ascending."""
    agg = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return order_report(agg, [column], count_column="count")


def confusion_matrix(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs, ascending."""
    agg = predictions.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("count"))
    return agg.orderBy(label, prediction)


__all__ = [
    "class_distribution",
    "confusion_matrix",
    "distance_bucket_summary",
    "monthly_revenue",
    "order_report",
    "payment_type_summary",
    "pickup_period_summary",
    "pickup_zone_summary",
    "preview",
    "report_bundle",
    "report_groups",
    "reports_from_groups",
    "trips_by_hour",
    "weekend_bucket_summary",
]


def zone_demand_by_hour(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup zone and hour, and the share of each hour's busiest zone.

    Trips without a known zone are left out. Trips are counted per zone and hour before
    the lookup is joined, so a busy zone is one row like any other.
    """
    counted = clean.groupBy("PULocationID", "pickup_hour").agg(_trip_count())
    named = counted.join(zones.select(F.col("LocationID").alias("PULocationID"), "Borough", "Zone"), "PULocationID")
    hour = Window.partitionBy("pickup_hour")
    share = F.max("trip_count").over(hour) / F.sum("trip_count").over(hour)
    return named.select("PULocationID", "pickup_hour", "Borough", "Zone", "trip_count", share.alias("busiest_zone_share"))


def late_delivery_summary(
    events: DataFrame, first_batch: str = "2025-03-03 00:00:00Z", batch_minutes: int = 10, late_minutes: int = 15
) -> DataFrame:
    """Events and late events per delivery batch.

    Batch 0 collects arrivals from ``first_batch`` on; an event counts as arrived when its
    batch closes, and as late if that is more than ``late_minutes`` after it happened.
    """
    minute = 60_000_000
    closed = F.unix_micros(F.lit(first_batch).cast("timestamp")) + (F.col("micro_batch_id").cast("long") + 1) * (batch_minutes * minute)
    late = closed - F.unix_micros("event_timestamp") > late_minutes * minute
    return events.groupBy("micro_batch_id").agg(F.count(F.lit(1)).alias("event_count"), F.count_if(late).alias("late_count"))
