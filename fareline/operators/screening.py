"""Dividing raw trips into accepted and refused ones, with every reason for a refusal."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.cleaning import bound_condition, clean_condition, feature_columns
from fareline.schema import DEFAULT_RULES, REQUIRED_COLUMNS, TRIP_ID, Bound

REPEATED = "repeated"
ORIGINAL = "original_trip_id"
FINGERPRINT = "_fingerprint"


def _fingerprinted(raw: DataFrame, key: str) -> DataFrame:
    return raw.withColumn(FINGERPRINT, F.xxhash64(*[c for c in raw.columns if c != key]))


def shared_fingerprints(raw: DataFrame, key: str = TRIP_ID) -> DataFrame:
    """The fingerprints that trips with different keys have in common.

    A fingerprint is a hash of every column but the key, so trips that repeat each other share
    one. Only keys and fingerprints are grouped, never whole trips, which keeps the groups that
    a task holds in memory small. The partial aggregate in every task turns a record sent a
    million times into a few rows before they are shuffled.
    """
    groups = _fingerprinted(raw, key).groupBy(FINGERPRINT).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    return groups.where("_first < _last").select(FINGERPRINT)


def repeated_trips(raw: DataFrame, key: str = TRIP_ID, shared: DataFrame | None = None) -> DataFrame:
    """Trips that equal an earlier one in every column but the key.

    Nulls equal nulls and NaN equals NaN; texts are compared as stored. Returns the key of
    each repeat and :data:`ORIGINAL`, the lowest key among its equals. Trips are compared in
    full, but only those whose fingerprint is in ``shared``, by default the result of
    :func:`shared_fingerprints`. Stored before, its size is known, so that a small one is sent
    to the trips and the trips stay where they are.
    """
    columns = [c for c in raw.columns if c != key]
    shared = shared_fingerprints(raw, key) if shared is None else shared
    # Without the fingerprint the join below is quick to plan: Spark would rewrite its hash for every pair of equal columns.
    likely = _fingerprinted(raw, key).join(shared, FINGERPRINT, "left_semi").drop(FINGERPRINT)
    groups = likely.groupBy(*columns).agg(F.min(key).alias(ORIGINAL), F.count(F.lit(1)).alias("_copies"))
    groups = groups.where("_copies > 1").select(ORIGINAL, *[F.col(c).alias(f"_same_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_same_{c}")) for c in columns])
    return likely.join(groups, same).where(F.col(key) > F.col(ORIGINAL)).select(key, ORIGINAL)


def refusal_reasons(
    df: DataFrame, rules: Mapping[str, Bound] = DEFAULT_RULES, required: Iterable[str] = REQUIRED_COLUMNS
) -> list[Column]:
    """One expression per possible reason over raw trips: its name where it applies, else null.

    ``missing_<column>`` for a required column that is null or NaN, ``range_<column>`` for a
    quantity that has a value outside its range.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    derived = feature_columns()

    def absent(c: Column, floating: bool) -> Column:
        return (c.isNull() | F.isnan(c)) if floating else c.isNull()

    reasons = []
    for name in required:
        floating = isinstance(types[name], (T.DoubleType, T.FloatType))
        reasons.append(F.when(absent(F.col(name), floating), F.lit(f"missing_{name}")))
    for name, bound in rules.items():
        value = derived.get(name, F.col(name))
        floating = name in derived or isinstance(types[name], (T.DoubleType, T.FloatType))
        inside = bound_condition(value, bound)
        reasons.append(F.when(~absent(value, floating) & ~inside, F.lit(f"range_{name}")))
    return reasons


def screen_trips(raw: DataFrame, repeats: DataFrame, rules: Mapping[str, Bound] = DEFAULT_RULES) -> DataFrame:
    """The raw trips that are refused: repeats, and all that cleaning drops.

    Adds ``reasons`` (ascending, never empty) and :data:`ORIGINAL` (null unless the trip is a
    repeat) to the raw columns. ``repeats`` comes from :func:`repeated_trips`.
    """
    reasons = F.array(*refusal_reasons(raw, rules), F.when(F.col(ORIGINAL).isNotNull(), F.lit(REPEATED)))
    judged = raw.withColumn("_clean", F.coalesce(clean_condition(raw, rules), F.lit(False)))
    refused = judged.join(repeats, TRIP_ID, "left").where(~F.col("_clean") | F.col(ORIGINAL).isNotNull())
    return refused.select(*raw.columns, F.array_sort(F.array_compact(reasons)).alias("reasons"), ORIGINAL)
