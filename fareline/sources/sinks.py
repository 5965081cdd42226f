"""Writers: partitioned and single-table Parquet, CSV reports and exports, JSON metrics.

Every writer replaces earlier output at its path. Report files are written
through one task only because reports are small (one row per group); large
tables are written by every task in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.sampling import cap_rows
from fareline.sources.trips import file_name_column, input_file_names

# Timestamps in CSV keep all six fractional digits (Spark's default keeps three).
CSV_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": CSV_TIMESTAMP_NTZ_FORMAT,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_partitioned(df: DataFrame, path: str, by: str = "pickup_month") -> None:
    """Overwrite ``path`` with one folder per value of ``by``.

    Rows are not shuffled first: each task writes at most one file per value it
    holds, so a month never funnels through one task.
    """
    df.write.mode("overwrite").partitionBy(by).parquet(path)


def write_table(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Overwrite ``path`` with an unpartitioned Parquet table. An empty input still
    writes its schema."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with exactly one headed CSV file holding ``df`` in its order."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def export_preview(df: DataFrame, path: str, n: int = 1000, order_by: tuple[str, ...] = ("trip_id",)) -> None:
    """Write the first ``n`` rows in ``order_by`` order, all columns, as one headed CSV file.

    The rows are chosen by :func:`~fareline.operators.sampling.cap_rows`.
    """
    write_report_csv(cap_rows(df, n, order_by), path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by this module with a declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def file_stem_column() -> F.Column:
    """Input file name without its last extension."""
    return F.regexp_replace(file_name_column(), r"\.[^.]*$", "")


def parquet_to_csv(raw: DataFrame, dst: str, stem_column: str = "file_stem") -> DataFrame:
    """Write every row and column of ``raw`` as headed CSV, one folder per input file stem.

    Returns one row per input file stem with the number of rows written; a
    file without rows counts 0 (and, having no rows, gets no folder). The
    write and the count each read the files once; the count touches only file
    metadata.
    """
    spark = raw.sparkSession
    columns = [F.col(f"`{c}`") for c in raw.columns]
    tagged = raw.select(*columns, file_stem_column().alias(stem_column))
    tagged.write.mode("overwrite").partitionBy(stem_column).options(**CSV_OPTIONS).csv(dst)
    counts = raw.groupBy(file_stem_column().alias(stem_column)).agg(F.count(F.lit(1)).alias("row_count"))
    stems = sorted({name.rsplit(".", 1)[0] for name in input_file_names(raw)})
    files = spark.createDataFrame([(s,) for s in stems], f"{stem_column} string")
    return (
        files.join(counts, stem_column, "left")
        .select(stem_column, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
        .orderBy(stem_column)
    )



def write_metrics(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a metrics record (one or a few rows) as JSON."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_metrics(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a metrics record back with its declared schema."""
    return spark.read.schema(schema).json(path)
