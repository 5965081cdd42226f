"""Hourly demand per pickup zone and its forecast for the coming week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.features import clock_hour

WEEK_HOURS = 168
WEEK = timedelta(hours=WEEK_HOURS)
#: Weeks of pooled evidence that a zone's own counts are weighed against; the last known week decides.
PRIOR_WEEKS = (0.5, 2.0, 8.0, 32.0, 128.0)


def _moment(at: datetime) -> Column:
    """A wall-clock time as a column, whatever the session's time zone."""
    return F.lit(at.isoformat()).cast("timestamp_ntz")


def hourly_demand(clean: DataFrame) -> DataFrame:
    """Trips per pickup zone and clock hour; hours without trips have no row."""
    known = clean.where(F.col("PULocationID").isNotNull())
    return known.groupBy("PULocationID", clock_hour("tpep_pickup_datetime").alias("pickup_time")).agg(F.count(F.lit(1)).alias("trip_count"))


def zone_hours(zones: DataFrame, start: datetime) -> DataFrame:
    """Every zone of the lookup with each hour of the week from ``start`` on."""
    hour = F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("slot")
    grid = zones.select(F.col("LocationID").alias("PULocationID"), hour)
    return grid.withColumn("pickup_time", _moment(start) + F.make_dt_interval(hours=F.col("slot")))


def _slot(start: datetime) -> tuple[Column, Column]:
    """Hour of the week counted from ``start``, and how many weeks before it (1 for the last)."""
    since = F.col("pickup_time") - _moment(start)
    hours = F.extract(F.lit("DAY"), since) * 24 + F.extract(F.lit("HOUR"), since)
    return F.pmod(hours, F.lit(WEEK_HOURS)).cast("int"), -F.floor(hours / WEEK_HOURS)


def expected_demand(demand: DataFrame, grid: DataFrame, start: datetime, weeks: int, decay: float) -> tuple[DataFrame, float]:
    """For each zone and hour of ``grid``: ``own`` and ``pooled`` demand of the weeks before ``start``.

    ``own`` is the weighted mean of the zone's counts at that hour of the week, each week
    weighing ``decay`` times the one after it. ``pooled`` is the zone's mean level spread
    over the week as the whole city's trips are. Also gives the sum of the weights.
    """
    slot, week = _slot(start)
    past = demand.where((F.col("pickup_time") < _moment(start)) & (F.col("pickup_time") >= _moment(start - weeks * WEEK)))
    past = past.select("PULocationID", slot.alias("slot"), week.alias("week"), "trip_count")
    known = [r.week for r in past.select("week").distinct().collect()]
    total = sum(decay ** (w - 1) for w in known) or 1.0
    weighted = (F.sum(F.col("trip_count") * F.pow(F.lit(decay), F.col("week") - 1)) / total).alias("mean")
    own = past.groupBy("PULocationID", "slot").agg(weighted)
    level = own.groupBy("PULocationID").agg((F.sum("mean") / WEEK_HOURS).alias("level"))
    city = own.groupBy("slot").agg(F.sum("mean").alias("city"))
    city_level = own.agg(F.sum("mean") / WEEK_HOURS).first()[0] or 1.0
    joined = grid.join(own, ["PULocationID", "slot"], "left").join(level, "PULocationID", "left").join(city, "slot", "left")
    zero = F.lit(0.0)
    pooled = F.coalesce("level", zero) * F.coalesce("city", zero) / city_level
    return joined.select(*grid.columns, F.coalesce("mean", zero).alias("own"), pooled.alias("pooled")), total


def forecast_demand(
    demand: DataFrame, zones: DataFrame, start: datetime = datetime(2025, 12, 1), weeks: int = 12, decay: float = 0.9
) -> DataFrame:
    """Expected trips per zone and hour for the week from ``start`` (a full hour), beside what happened.

    Hourly counts of one zone are small and noisy, so each zone's own weekly pattern is drawn
    towards the city's, the more the less it says: the number of weeks that the city's
    pattern counts for is the one that would have forecast the last known week best. Only
    pickups before ``start`` are used. ``demand`` comes from :func:`hourly_demand`; its hours
    per zone bound the work, whatever the number of trips.

    Returns PULocationID, pickup_time, trip_count, last_week_count (both 0 when there are no
    trips) and forecast.
    """
    counts = demand.select("PULocationID", "pickup_time", "trip_count")

    def blend(total: float, prior: float) -> Column:
        return (F.col("own") * total + F.col("pooled") * prior) / (total + prior)

    past, total = expected_demand(demand, zone_hours(zones, start - WEEK), start - WEEK, weeks, decay)
    past = past.join(counts, ["PULocationID", "pickup_time"], "left")
    misses = [F.avg(F.pow(blend(total, p) - F.coalesce("trip_count", F.lit(0)), 2)) for p in PRIOR_WEEKS]
    errors = past.agg(*misses).first()
    prior = min(zip(errors, PRIOR_WEEKS, strict=True), key=lambda e: (e[0] if e[0] is not None else 0.0, e[1]))[1]

    ahead, total = expected_demand(demand, zone_hours(zones, start), start, weeks, decay)
    week_later = F.col("pickup_time") + F.make_dt_interval(hours=F.lit(WEEK_HOURS))
    last_week = demand.select("PULocationID", week_later.alias("pickup_time"), F.col("trip_count").alias("last_week_count"))
    found = ahead.join(counts, ["PULocationID", "pickup_time"], "left").join(last_week, ["PULocationID", "pickup_time"], "left")
    zero = F.lit(0).cast("bigint")
    return found.select(
        "PULocationID",
        "pickup_time",
        F.coalesce("trip_count", zero).alias("trip_count"),
        F.coalesce("last_week_count", zero).alias("last_week_count"),
        blend(total, prior).alias("forecast"),
    )
