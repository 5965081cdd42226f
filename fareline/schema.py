"""Column names, schemas and default parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TRIP_ID = "trip_id"

# The eleven raw meter columns the jobs use, in the order they are projected.
SOURCE_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)

# Derived trip features, in the order they follow the source columns.
FEATURE_COLUMNS = (
    "trip_duration_minutes",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "is_weekend",
    "fare_per_mile",
    "average_speed_mph",
    "trip_distance_bucket",
)

CLEAN_COLUMNS = (TRIP_ID,) + SOURCE_COLUMNS + FEATURE_COLUMNS

# Fields whose absence (null, or NaN for doubles) makes a trip unusable.
REQUIRED_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "total_amount",
)

# Raw columns profiled for their value ranges before cleaning.
RANGE_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "total_amount")

# Inputs of the fare regression, in vector order; the label is fare_amount.
FARE_FEATURES = (
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "is_weekend",
    "PULocationID",
    "DOLocationID",
)
FARE_TARGET = "fare_amount"

# Inputs of the distance-bucket classifier. Distance is left out because it
# defines the class.
BUCKET_FEATURES = (
    "passenger_count",
    "fare_amount",
    "total_amount",
    "trip_duration_minutes",
    "pickup_hour",
    "pickup_day_of_week",
    "pickup_month",
    "is_weekend",
    "PULocationID",
    "DOLocationID",
)
BUCKET_TARGET = "trip_distance_bucket"


@dataclass(frozen=True)
class Bound:
    """A kept range: low < x (or low <= x) and x <= high."""

    low: float
    high: float
    low_inclusive: bool = False


# Validity ranges a clean trip must satisfy (durations in minutes, miles,
# dollars, miles per hour).
DEFAULT_RULES: dict[str, Bound] = {
    "trip_duration_minutes": Bound(0, 180),
    "trip_distance": Bound(0, 100),
    "passenger_count": Bound(1, 6, low_inclusive=True),
    "fare_amount": Bound(0, 500),
    "total_amount": Bound(0, 1000),
    "average_speed_mph": Bound(1, 100, low_inclusive=True),
    "fare_per_mile": Bound(1, 100, low_inclusive=True),
}

# Fixed street tariff used to quote fares: base, per mile, per minute and
# weekend surcharge, in dollars.
TARIFF_BASE = 3.00
TARIFF_PER_MILE = 2.65
TARIFF_PER_MINUTE = 0.35
TARIFF_WEEKEND = 1.25

# Schema of the raw meter records as stored.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)

# Schema of the trip events delivered by the stream producer.
TRIP_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("micro_batch_id", T.IntegerType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("pickup_day_of_week", T.IntegerType()),
        T.StructField("pickup_month", T.IntegerType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
    ]
)
