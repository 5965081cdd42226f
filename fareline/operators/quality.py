"""Data-quality profiles: null counts, value ranges, column profiles, retention.

Every profile is a single global aggregate, so each needs exactly one scan of
its input: tasks compute partial counts, minima and maxima and one task merges
one row per task. Profiles that combine several measures (for example
:func:`raw_quality_profile`) evaluate them in the same pass instead of
rescanning the table per measure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.operators.cleaning import clean_condition, select_trip_columns
from fareline.schema import DEFAULT_RULES, RANGE_COLUMNS, REQUIRED_COLUMNS, Bound
from fareline.sources.trips import FILE_NAME, file_name_column, input_file_names

VARIANCE_FLOOR = 1e-12


def _null_count(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def null_count_columns(columns: Sequence[str], prefix: str = "") -> list[Column]:
    return [_null_count(c).alias(f"{prefix}{c}") for c in columns]


def range_columns(columns: Sequence[str]) -> list[Column]:
    out: list[Column] = []
    for c in columns:
        out += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return out


def retention_columns(raw: DataFrame, rules: Mapping[str, Bound] = DEFAULT_RULES) -> list[Column]:
    raw_rows = F.count(F.lit(1))
    clean_rows = F.count_if(clean_condition(raw, rules))
    return [
        raw_rows.alias("raw_rows"),
        clean_rows.alias("clean_rows"),
        (raw_rows - clean_rows).alias("rows_removed"),
        F.try_divide(clean_rows.cast("double"), raw_rows.cast("double")).alias("retention_rate"),
    ]


def null_counts(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row: the number of nulls in each column (NaN is a value, not null)."""
    return df.agg(*null_count_columns(columns))


def numeric_ranges(df: DataFrame, columns: Sequence[str] = RANGE_COLUMNS) -> DataFrame:
    """One row of ``min_<c>``, ``max_<c>`` per column; NaN ranks above every number."""
    return df.agg(*range_columns(columns))


def retention_summary(raw: DataFrame, rules: Mapping[str, Bound] = DEFAULT_RULES) -> DataFrame:
    """Raw rows, rows kept by cleaning, rows removed and the kept share, in one pass."""
    select_trip_columns(raw)
    return raw.agg(*retention_columns(raw, rules))


def raw_quality_profile(raw: DataFrame, rules: Mapping[str, Bound] = DEFAULT_RULES) -> DataFrame:
    """Null counts, value ranges and retention of raw trips, all in one scan."""
    select_trip_columns(raw)
    return raw.agg(
        *null_count_columns(REQUIRED_COLUMNS, prefix="null_"),
        *range_columns(RANGE_COLUMNS),
        *retention_columns(raw, rules),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column, in table order: position, column, dtype, row_count, null_count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)
    ]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
            F.col("_rows").alias("row_count"),
            F.col(f"_n{i}").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return one.select(F.inline(F.array(*entries)))


def retention_by_file(raw: DataFrame, rules: Mapping[str, Bound] = DEFAULT_RULES) -> DataFrame:
    """Raw and kept rows per input file (base name); files without rows give 0 and 0.

    Counting is one grouped aggregate over the file-name metadata column. The
    list of input files comes from the relation's file index (metadata the
    planner already holds), so empty files still appear.
    """
    select_trip_columns(raw)
    spark = raw.sparkSession
    counts = raw.groupBy(F.col(FILE_NAME).alias("file_name")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(clean_condition(raw, rules)).alias("clean_rows")
    )
    counts = counts.withColumn("file_name", file_name_column("file_name"))
    names = input_file_names(raw)
    files = spark.createDataFrame([(n,) for n in names], "file_name string")
    return (
        files.join(counts, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
            F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
        )
        .orderBy("file_name")
    )


def feature_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean and floored population deviation of each column, one row per column.

    ``std`` is ``sqrt(max(var_pop, 1e-12))``, so a constant column gives 1e-6.
    Spark's ``var_pop`` merges partial moments, which is steadier than sums of
    squares at large counts.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"_m{i}"), F.var_pop(c).alias(f"_v{i}")]
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(c).alias("column"),
            F.col("_rows").alias("row_count"),
            F.col(f"_m{i}").alias("mean"),
            F.sqrt(F.greatest(F.col(f"_v{i}"), F.lit(VARIANCE_FLOOR))).alias("std"),
        )
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*entries)))


def stats_map(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Collect a :func:`feature_stats` result (one row per column) as ``{column: (mean, std)}``."""
    return {r["column"]: (r["mean"], r["std"]) for r in stats.collect()}


__all__ = [
    "column_profile",
    "feature_stats",
    "null_counts",
    "numeric_ranges",
    "raw_quality_profile",
    "retention_by_file",
    "retention_summary",
    "stats_map",
]

