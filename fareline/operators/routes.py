"""Reports over pairs of zones and over time: travel times, comparable fares, busy taxis, balances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.features import clock_hour, pickup_period
from fareline.schema import TRIP_ID

ROUTE = ("PULocationID", "DOLocationID")


def route_travel_times(clean: DataFrame, quantiles: Sequence[float] = (0.5, 0.9)) -> DataFrame:
    """Trips per route and period of the day with exact, interpolated quantiles of their minutes.

    Trips are first counted per duration. Meters record whole seconds, so a valid trip has one
    of at most 10,800 durations, and however many trips a route has, the task that finishes
    it reads no more rows than that.
    """
    keys = [*ROUTE, "pickup_period"]
    known = clean.where(F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull())
    counted = known.groupBy(*ROUTE, pickup_period("pickup_hour").alias("pickup_period"), "trip_duration_minutes").agg(
        F.count(F.lit(1)).alias("n")
    )
    found = counted.groupBy(*keys).agg(
        F.sum("n").alias("trip_count"),
        F.percentile("trip_duration_minutes", F.array(*[F.lit(q) for q in quantiles]), F.col("n")).alias("minutes"),
    )
    names = ["median_minutes" if q == 0.5 else f"p{round(100 * q)}_minutes" for q in quantiles]
    return found.select(*keys, "trip_count", *[F.col("minutes")[i].alias(name) for i, name in enumerate(names)])


def latest_comparable_fare(clean: DataFrame, slice_of: str = "day") -> DataFrame:
    """Each trip beside the last trip of its route that had ended when it began.

    Among equal dropoffs the highest trip_id counts. Trips with an unknown zone keep a row
    without a comparable one.

    Pickups and dropoffs of a route are put in order within one time slice (``day``, or
    ``hour`` for very busy routes), so no task holds a whole route. What earlier slices hand
    on is their last dropoff: one row per route and slice.
    """
    fare = F.struct(F.col("tpep_dropoff_datetime").alias("at"), TRIP_ID, "fare_amount")
    known = F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull()
    start = F.struct(F.col("tpep_pickup_datetime").alias("at"), F.lit(1).alias("is_start"), F.lit(None).cast("struct<at:timestamp_ntz,trip_id:bigint,fare_amount:double>").alias("ended"))
    end = F.struct(F.col("tpep_dropoff_datetime").alias("at"), F.lit(0).alias("is_start"), fare.alias("ended"))
    trips = clean.select(*ROUTE, TRIP_ID, "fare_amount", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    events = trips.where(known).select(*ROUTE, TRIP_ID, "fare_amount", F.inline(F.array(end, start)))
    events = events.withColumn("slice", clock_hour("at") if slice_of == "hour" else F.to_date("at"))

    part = [*ROUTE, "slice"]
    in_slice = Window.partitionBy(*part).orderBy("at", "is_start", TRIP_ID).rowsBetween(Window.unboundedPreceding, 0)
    matched = events.withColumn("own", F.last("ended", ignorenulls=True).over(in_slice)).where("is_start = 1")

    earlier = Window.partitionBy(*ROUTE).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = events.groupBy(*part).agg(F.max("ended").alias("ended"))
    carried = slices.select(*part, F.last("ended", ignorenulls=True).over(earlier).alias("carried"))

    latest = F.coalesce("own", "carried")
    found = matched.join(carried, part).select(
        TRIP_ID, "fare_amount", latest[TRIP_ID].alias("comparable_trip_id"), latest["fare_amount"].alias("comparable_fare")
    )
    unknown = trips.where(~known).select(
        TRIP_ID, "fare_amount", F.lit(None).cast("bigint").alias("comparable_trip_id"), F.lit(None).cast("double").alias("comparable_fare")
    )
    return found.unionByName(unknown)


def trips_in_progress(clean: DataFrame) -> DataFrame:
    """The largest number of a zone's trips under way at once, per date, and when it is reached first.

    A trip is under way from its pickup, included, to its dropoff, excluded. It is cut at
    midnight into one stretch per date; starts and ends are added up per instant before they
    are put in order, so the busiest zone gives a task at most one row per second of a day.
    """
    day = F.explode(
        F.sequence(F.to_date("tpep_pickup_datetime"), F.to_date(F.col("tpep_dropoff_datetime") - F.expr("INTERVAL '0.000001' SECOND")))
    )
    stretch = clean.where(F.col("PULocationID").isNotNull()).select(
        "PULocationID", day.alias("service_date"), "tpep_pickup_datetime", "tpep_dropoff_datetime"
    )
    midnight = F.col("service_date").cast("timestamp_ntz")
    steps = stretch.select(
        "PULocationID",
        "service_date",
        F.inline(
            F.array(
                F.struct(F.greatest("tpep_pickup_datetime", midnight).alias("at"), F.lit(1).alias("change")),
                F.struct(F.col("tpep_dropoff_datetime").alias("at"), F.lit(-1).alias("change")),
            )
        ),
    )
    # Ends after midnight change nothing on the date that they close.
    steps = steps.where(F.to_date("at") == F.col("service_date")).groupBy("PULocationID", "service_date", "at").agg(F.sum("change").alias("change"))
    running = Window.partitionBy("PULocationID", "service_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    under_way = steps.withColumn("trips", F.sum("change").over(running))
    peak = under_way.groupBy("PULocationID", "service_date").agg(F.max(F.struct("trips", _earlier_first("at"))).alias("top"))
    return peak.select(
        "PULocationID",
        "service_date",
        F.col("top.trips").alias("peak_trips"),
        (F.col("service_date").cast("timestamp_ntz") - F.col("top.left")).alias("peak_time"),
    )


def _earlier_first(at: str) -> Column:
    """The time from an instant back to midnight: larger for earlier instants of a date."""
    return (F.col("service_date").cast("timestamp_ntz") - F.col(at)).alias("left")


def zone_vehicle_balance(clean: DataFrame) -> DataFrame:
    """Trips leaving and reaching each zone per hour, and arrivals minus departures since midnight."""
    hour = clock_hour("at").alias("hour_start")
    left = F.struct(F.col("PULocationID").alias("LocationID"), F.col("tpep_pickup_datetime").alias("at"), F.lit(1).alias("out"))
    reached = F.struct(F.col("DOLocationID").alias("LocationID"), F.col("tpep_dropoff_datetime").alias("at"), F.lit(0).alias("out"))
    ends = clean.select(F.inline(F.array(left, reached))).where("LocationID is not null")
    hours = ends.groupBy("LocationID", hour).agg(F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals"))
    since_midnight = Window.partitionBy("LocationID", F.to_date("hour_start")).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("day_balance", F.sum(F.col("arrivals") - F.col("departures")).over(since_midnight))
