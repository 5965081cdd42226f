"""Sampling, splitting, dense row positions and capped inputs.

Row positions need a global order, which a DataFrame does not carry. The
position index here is fully distributed: one range-partitioned sort, one
reliable checkpoint (to the shared ``spark.checkpoint.dir``) that fixes
partition membership, a per-partition count (one small row per partition)
and a join with the cumulative offsets, one per partition. No window runs without a partition key over the data,
and no rows pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.schema import TRIP_ID
from fareline.session import shared_dir



def sample_condition(fraction: float, seed: int = 42, key: Sequence[str] = (TRIP_ID,)) -> Column:
    """True for the rows a Bernoulli sample keeps: each independently with probability ``fraction``."""
    if fraction >= 1.0:
        return F.lit(True)
    return uniform_from_key(key, seed, SAMPLE_STREAM) < F.lit(float(fraction))


def sample_rows(
    df: DataFrame, fraction: float = 0.03, seed: int = 42, key: Sequence[str] | None = None
) -> DataFrame:
    """Bernoulli sample without replacement; a fraction of 1 or more returns the input.

    Each row is kept independently with probability ``fraction``, decided by a
    seeded hash of its ``key`` (default ``trip_id`` when present, else every
    column): the same seed gives the same sample on any layout, and the sample
    is a plain filter that runs inside the scan's generated code.
    """
    if fraction >= 1.0:
        return df
    key = list(key) if key else ([TRIP_ID] if TRIP_ID in df.columns else list(df.columns))
    return df.filter(sample_condition(fraction, seed, key))


# Separate hash streams, so that a sample and a split drawn with the same seed
# are independent of each other.
SAMPLE_STREAM = "sample"
SPLIT_STREAM = "split"
VALIDATION_STREAM = "validation"

QUANTILE_STEPS = 10_000


def uniform_from_key(key: Sequence[str], seed: int, stream: str = SPLIT_STREAM) -> Column:
    """A value in [0, 1) drawn from a seeded 64-bit hash of the key columns.

    It depends only on the row's key, so it is the same however the data is
    partitioned or ordered and whenever it is recomputed. Different ``stream``
    names give independent values for the same key and seed.
    """
    hashed = F.xxhash64(F.lit(stream), F.lit(seed), *[F.col(c) for c in key])
    bits = hashed.bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def _split_bounds(weights: Sequence[float]) -> list[tuple[float, float]]:
    total = float(sum(weights))
    bounds, low = [], 0.0
    for i, w in enumerate(weights):
        high = 1.0 if i == len(weights) - 1 else low + w / total
        bounds.append((low, high))
        low = high
    return bounds


def split_column(
    weights: Sequence[float], names: Sequence[str], seed: int = 42, key: Sequence[str] = (TRIP_ID,)
) -> Column:
    """The name of the part each row falls in, chosen with probability proportional to its weight."""
    u = uniform_from_key(key, seed)
    bounds = _split_bounds(weights)
    expr = F.lit(names[-1])
    for (low, high), name in reversed(list(zip(bounds[:-1], names[:-1]))):
        expr = F.when(u < F.lit(high), F.lit(name)).otherwise(expr)
    return expr


def random_split(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42, key: Sequence[str] | None = None
) -> list[DataFrame]:
    """Seeded random split; each row lands in exactly one part, independently of the others.

    A row's part comes from a seeded hash of its ``key`` (default: ``trip_id`` when
    present, else every column), so membership does not depend on layout and no
    sort or cache is needed to keep the parts disjoint when they are recomputed.
    Each pass over a part is a plain filter.
    """
    key = list(key) if key else ([TRIP_ID] if TRIP_ID in df.columns else list(df.columns))
    u = uniform_from_key(key, seed)
    return [df.filter((u >= F.lit(low)) & (u < F.lit(high))) for low, high in _split_bounds(weights)]


def label_split(
    df: DataFrame,
    names: Sequence[str] = ("train", "test"),
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 42,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Every row with a ``split`` column naming its part of :func:`random_split` (one pass)."""
    key = list(key) if key else ([TRIP_ID] if TRIP_ID in df.columns else list(df.columns))
    return df.withColumn("split", split_column(weights, names, seed, key))


def with_position(df: DataFrame, order_by: Sequence[str], name: str = "position") -> DataFrame:
    """Append the zero-based rank of each row in ``order_by`` order (ties keep sort order).

    The result is checkpointed, so later actions see the same positions. So are the offsets,
    one small row per partition, which are sent to the rows: reading the result again neither
    counts nor shuffles them.
    """
    spark = df.sparkSession
    shared_dir(spark)
    tagged = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    offsets = F.broadcast(offsets.checkpoint(eager=True))
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(offsets, "_part", "left")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_part", "_seq", "_offset")
    )


def modulo_split(
    df: DataFrame, order_by: Sequence[str], k: int = 5, test_name: str = "test", train_name: str = "train"
) -> DataFrame:
    """Repeatable split: rows whose zero-based position is divisible by ``k`` are test.

    Adds ``position`` and ``split``; gives ceil(n / k) test rows.
    """
    positioned = with_position(df, order_by)
    return positioned.withColumn(
        "split", F.when(F.pmod(F.col("position"), F.lit(k)) == 0, F.lit(test_name)).otherwise(F.lit(train_name))
    )


def cap_rows(df: DataFrame, max_rows: int | None, order_by: Sequence[str]) -> DataFrame:
    """The first ``max_rows`` rows in ``order_by`` order; ``None`` keeps every row.

    Rows far beyond the cap are filtered out by a quantile of the first order column, so the
    final top-k never gathers ``max_rows`` rows from every task. One pass gives the row count
    and the quantiles to choose from; only a cap below a few thousandths of the rows needs another.
    """
    if max_rows is None:
        return df
    first, left = F.col(order_by[0]), df
    shares = [2.0**-i for i in range(1, 11)]
    while True:
        quantiles = F.percentile_approx(first, F.array(*[F.lit(s) for s in shares]), F.lit(QUANTILE_STEPS))
        count, bounds = left.agg(F.count(first), quantiles).first()
        # A quantile may be off by one step in rank; twice the cap stays clear of that.
        enough = [i for i, s in enumerate(shares) if s * count > 2 * max_rows + 2 * count / QUANTILE_STEPS]
        if not enough:
            break
        left = left.where(first.isNull() | (first <= F.lit(bounds[enough[-1]])))
        if enough[-1] < len(shares) - 1:
            break
    return left.orderBy(*order_by).limit(max_rows)


__all__ = [
    "cap_rows",
    "label_split",
    "modulo_split",
    "random_split",
    "sample_rows",
    "with_position",
]
