"""Reading raw and clean trip tables."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.cleaning import clean_trips
from fareline.schema import CLEAN_COLUMNS, RAW_TRIP_SCHEMA

DEFAULT_PATTERN = "*.parquet"


def read_trips(
    spark: SparkSession, path: str, pattern: str = DEFAULT_PATTERN, merge_schema: bool = True
) -> DataFrame:
    """Read every Parquet file under ``path`` whose name matches ``pattern`` as one table.

    Stored names and types are kept. A pattern that matches no file raises
    ``FileNotFoundError``. With ``merge_schema`` the footers of all files are
    reconciled in a distributed job, so files that store one column with
    different types fail here instead of producing wrong values later.
    """
    reader = spark.read.option("pathGlobFilter", pattern)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        cond = exc.getCondition() or ""
        if cond in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise FileNotFoundError(f"no trip file matches {pattern!r} under {path}") from exc
        raise


FILE_NAME = "_metadata.file_name"


def file_name_column(encoded: str = FILE_NAME) -> Column:
    """Base name of an input file as it is on storage; Spark gives it percent-encoded."""
    return F.url_decode(F.regexp_replace(F.col(encoded), r"\+", "%2B"))


def input_file_names(df: DataFrame) -> list[str]:
    """Base names of the files behind ``df``, from the planner's file index (no data is read)."""
    return sorted({unquote(p.rstrip("/").rsplit("/", 1)[-1]) for p in df.inputFiles()})


def trip_table_path(data_dir: str, table: str = "yellow_trips") -> str:
    """Location of a named table inside a data folder (``<dir>/<table>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def clean_schema(spark: SparkSession) -> T.StructType:
    """Names and types of the clean trip table."""
    return clean_trips(spark.createDataFrame([], RAW_TRIP_SCHEMA)).schema


def read_clean(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored clean trip table, all or chosen columns, in clean column order.

    A month-partitioned table puts ``pickup_month`` last on reading; the column
    order is restored here and the partition value keeps type int. Filters on
    ``pickup_month`` prune whole partition folders. A table stored without rows is empty;
    a missing path raises ``FileNotFoundError``.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        cond = exc.getCondition() or ""
        if cond == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no clean trip table at {path}") from exc
        if cond != "UNABLE_TO_INFER_SCHEMA":
            raise
        df = spark.createDataFrame([], clean_schema(spark))
    wanted = list(columns) if columns else [c for c in CLEAN_COLUMNS if c in df.columns]
    order = [c for c in CLEAN_COLUMNS if c in wanted] + [c for c in wanted if c not in CLEAN_COLUMNS]
    if "pickup_month" in order:
        df = df.withColumn("pickup_month", F.col("pickup_month").cast("int"))
    return df.select(*order)
