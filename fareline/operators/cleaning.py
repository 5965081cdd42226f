"""Projection, completeness, validity and cleaning of raw trips.

All steps are narrow transformations: one projection and one filter that
Catalyst fuses into a single whole-stage-codegen span over the Parquet scan.
Bounds on source columns (distance, passengers, fare, total) and the
not-null requirements reach the scan as pushed filters; only the bounds on
derived ratios and durations are evaluated after it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions import features as fx
from fareline.schema import (
    DEFAULT_RULES,
    FEATURE_COLUMNS,
    REQUIRED_COLUMNS,
    SOURCE_COLUMNS,
    TRIP_ID,
    Bound,
)


class MissingColumnsError(ValueError):
    """Raised when required columns are absent; names all of them."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing required trip columns: " + ", ".join(missing))


def select_trip_columns(df: DataFrame, keep: Iterable[str] = (TRIP_ID,)) -> DataFrame:
    """Project the eleven source columns, preceded by any ``keep`` columns present.

    Names match exactly, case included. Raises :class:`MissingColumnsError`
    naming every absent source column.
    """
    present = set(df.columns)
    missing = [c for c in SOURCE_COLUMNS if c not in present]
    if missing:
        raise MissingColumnsError(missing)
    leading = [c for c in keep if c in present and c not in SOURCE_COLUMNS]
    return df.select(*leading, *SOURCE_COLUMNS)


def feature_columns(weekday_base: str = "sunday1") -> dict[str, Column]:
    """The eight derived features as named expressions over the source columns."""
    pickup = F.col("tpep_pickup_datetime")
    duration = fx.trip_duration_minutes(pickup, F.col("tpep_dropoff_datetime"))
    return {
        "trip_duration_minutes": duration,
        "pickup_hour": fx.pickup_hour(pickup),
        "pickup_day_of_week": fx.pickup_day_of_week(pickup, weekday_base),
        "pickup_month": fx.pickup_month(pickup),
        "is_weekend": fx.is_weekend(pickup),
        "fare_per_mile": fx.fare_per_mile("fare_amount", "trip_distance"),
        "average_speed_mph": fx.average_speed_mph("trip_distance", duration),
        "trip_distance_bucket": fx.trip_distance_bucket("trip_distance"),
    }


def add_trip_features(df: DataFrame, weekday_base: str = "sunday1") -> DataFrame:
    """Append the eight derived features to projected trips, without filtering."""
    return df.withColumns(feature_columns(weekday_base))


def _present(c: Column, dtype: T.DataType) -> Column:
    ok = c.isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        ok = ok & ~F.isnan(c)
    return ok


def completeness_condition(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> Column:
    """True when every required column is non-null and, for floating types, not NaN.

    The trip duration needs no check of its own: it is null exactly when a
    timestamp is, and a duration is never NaN.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    conds = [_present(F.col(c), types[c]) for c in required]
    return reduce(lambda a, b: a & b, conds)


def drop_incomplete(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows whose required fields are all present (null and NaN both count as absent)."""
    return df.filter(completeness_condition(df, required))


def bound_condition(column: str | Column, bound: Bound) -> Column:
    """Whether a column's value lies inside the range."""
    c = F.col(column) if isinstance(column, str) else column
    low = (c >= bound.low) if bound.low_inclusive else (c > bound.low)
    return low & (c <= bound.high)


def _interval_seconds(minutes: float) -> Column | None:
    micros = minutes * 60_000_000
    if not float(micros).is_integer():
        return None
    return F.expr(f"INTERVAL '{int(micros) / 1_000_000:.6f}' SECOND")


def duration_bound_condition(bound: Bound) -> Column | None:
    """The duration bound as a comparison of the elapsed wall-clock interval.

    ``minutes = micros / 60e6`` is monotonic and exact at whole-microsecond
    bounds, so comparing ``dropoff - pickup`` with an interval literal keeps the
    same rows while costing one integer comparison instead of the full duration
    arithmetic. Returns None when a bound is not a whole number of microseconds.
    """
    low, high = _interval_seconds(bound.low), _interval_seconds(bound.high)
    if low is None or high is None:
        return None
    elapsed = F.col("tpep_dropoff_datetime") - F.col("tpep_pickup_datetime")
    above = (elapsed >= low) if bound.low_inclusive else (elapsed > low)
    return above & (elapsed <= high)


def validity_condition(rules: Mapping[str, Bound] = DEFAULT_RULES, columns: Iterable[str] = ()) -> Column:
    """Conjunction of all range rules. A null comparison rejects the row (a filter
    keeps only true), and NaN fails every upper bound because Spark orders NaN
    above all numbers. Plain comparisons keep source bounds pushable to Parquet.
    When both timestamps are among ``columns`` the duration bound compares the
    elapsed interval directly (see :func:`duration_bound_condition`)."""
    present = set(columns)
    conds = []
    for name, bound in rules.items():
        cond = None
        if name == "trip_duration_minutes" and {"tpep_pickup_datetime", "tpep_dropoff_datetime"} <= present:
            cond = duration_bound_condition(bound)
        conds.append(cond if cond is not None else bound_condition(name, bound))
    return reduce(lambda a, b: a & b, conds)


def filter_valid(df: DataFrame, rules: Mapping[str, Bound] = DEFAULT_RULES) -> DataFrame:
    """Keep enriched trips inside every validity range."""
    return df.filter(validity_condition(rules, df.columns))


def clean_trips(
    raw: DataFrame,
    rules: Mapping[str, Bound] = DEFAULT_RULES,
    weekday_base: str = "sunday1",
) -> DataFrame:
    """Project, enrich and filter raw trips into the 19-column clean table (plus trip_id).

    Null tips, tolls and zones are kept; trips of other years are kept; repeated
    submissions stay.
    """
    projected = select_trip_columns(raw)
    enriched = add_trip_features(projected, weekday_base)
    keep = completeness_condition(enriched) & validity_condition(rules, enriched.columns)
    return enriched.filter(keep)


def clean_condition(
    df: DataFrame,
    rules: Mapping[str, Bound] = DEFAULT_RULES,
    weekday_base: str = "sunday1",
) -> Column:
    """Boolean expression over *raw* columns that is true exactly for rows kept by
    :func:`clean_trips`; lets profiles count kept rows in the same pass as others."""
    feats = feature_columns(weekday_base)
    types = {f.name: f.dataType for f in df.schema.fields}
    conds = [_present(F.col(c), types[c]) for c in REQUIRED_COLUMNS]
    for name, bound in rules.items():
        cond = duration_bound_condition(bound) if name == "trip_duration_minutes" else None
        if cond is None:
            c = feats.get(name, F.col(name))
            low = (c >= bound.low) if bound.low_inclusive else (c > bound.low)
            cond = low & (c <= bound.high)
        conds.append(cond)
    return reduce(lambda a, b: a & b, conds)


__all__ = [
    "FEATURE_COLUMNS",
    "MissingColumnsError",
    "add_trip_features",
    "bound_condition",
    "clean_condition",
    "clean_trips",
    "completeness_condition",
    "drop_incomplete",
    "duration_bound_condition",
    "feature_columns",
    "filter_valid",
    "select_trip_columns",
    "validity_condition",
]
