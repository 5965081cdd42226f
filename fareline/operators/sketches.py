"""Small daily summaries of trips that can be merged for any period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct counts are off by 0.8 % (one standard deviation) with 2**14 registers a day.
ROUTE_BITS = 14
#: Quantiles are off by well under 1 % of the rows.
FARE_ITEMS = 1000


def daily_summaries(clean: DataFrame) -> DataFrame:
    """One row per pickup date: trip count, a sketch of the routes served and one of the fares.

    Every task sketches its own trips of a date, so sketches are shuffled, not trips.
    """
    known = F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    route = F.when(known, F.shiftleft(F.col("PULocationID").cast("long"), 32) + F.col("DOLocationID"))
    return clean.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.hll_sketch_agg(route, ROUTE_BITS).alias("routes"),
        F.kll_sketch_agg_double("fare_amount", FARE_ITEMS).alias("fares"),
    )


def trailing_periods(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Trips, different routes and typical fare of the ``days`` dates up to each date with trips.

    Reads nothing but summaries of :func:`daily_summaries`. A route served on several dates
    counts once.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = summaries.select(later.alias("ahead"), "*").withColumn("pickup_date", F.date_add("pickup_date", F.col("ahead")))
    merged = spread.groupBy("pickup_date").agg(
        F.count_if(F.col("ahead") == 0).alias("own"),
        F.sum("trip_count").alias("trip_count"),
        F.hll_union_agg("routes").alias("routes"),
        F.kll_merge_agg_double("fares").alias("fares"),
    )
    return merged.where("own > 0").select(
        "pickup_date",
        "trip_count",
        F.hll_sketch_estimate("routes").alias("route_count"),
        F.kll_sketch_get_quantile_double("fares", F.lit(0.5)).alias("median_fare"),
    )
