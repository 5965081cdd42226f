"""Shards of nearly equal size by histogram sort: exact counts refine the splitters, one exchange follows."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BITS = 63
TEXT_BITS = 39
STEP_BITS = 8


def sort_key() -> Column:
    """A 63-bit key: the text's hash above the document's, so copies lie side by side
    and a large group of copies can still be cut between two of them."""
    tail = KEY_BITS - TEXT_BITS
    text = F.shiftrightunsigned(F.xxhash64("text"), 64 - TEXT_BITS)
    return F.shiftleft(text, tail).bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - tail))


def find_splitters(keys: DataFrame, parts: int, tolerance: float) -> tuple[list[int], list[int]]:
    """Boundaries that cut ``keys`` (``key``, ``size``) into ``parts`` of equal size.

    Every round counts the exact bytes below 256 probes inside each key range that still
    holds an unsettled boundary, and moves the boundary to the best probe. A boundary is
    settled once it is within ``tolerance`` of a part's size, or no key range is left to
    cut. The driver receives at most 256 sums a boundary and round.

    Returns the boundaries (first key of each later part), and for each the rows below it.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()["bytes"]
    goals = [total * i // parts for i in range(1, parts)]
    best = {g: (total, 0, 0, 0) for g in goals}
    ranges = {0: (0, 0, set(goals))}
    shift = KEY_BITS
    while ranges and shift > 0:
        step = min(STEP_BITS, shift)
        prefix = F.shiftright("key", shift) if shift < KEY_BITS else F.lit(0).cast("long")
        inside = keys.where(prefix.isin(list(ranges))) if shift < KEY_BITS else keys
        shift -= step
        cells = inside.groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        found: dict[int, list[tuple[int, int, int]]] = {}
        for cell, size, rows in sorted(cells.collect()):
            found.setdefault(cell >> step, []).append((cell, size, rows))
        open_ranges: dict[int, tuple[int, int, set[int]]] = {}
        for start, (below, rows_below, wanted) in ranges.items():
            own = found.get(start, [])
            sums = list(accumulate((size for _, size, _ in own), initial=below))
            counts = list(accumulate((rows for _, _, rows in own), initial=rows_below))
            for i, (cell, _, _) in enumerate(own):
                for goal in wanted:
                    for at, size, rows in ((cell, sums[i], counts[i]), (cell + 1, sums[i + 1], counts[i + 1])):
                        best[goal] = min(best[goal], (abs(size - goal), at << shift, size, rows))
                    if sums[i] < goal < sums[i + 1] and best[goal][0] > tolerance * total / parts:
                        open_ranges.setdefault(cell, (sums[i], counts[i], set()))[2].add(goal)
        ranges = open_ranges
    ordered = sorted((best[g][1], best[g][3]) for g in goals)
    return [k for k, _ in ordered], [r for _, r in ordered]


def _part_of(key: Column, cuts: list[int], first: int = 0) -> Column:
    """The number of boundaries at or below the key, by binary search."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(key < F.lit(cuts[middle]), _part_of(key, cuts[:middle], first)).otherwise(
        _part_of(key, cuts[middle + 1 :], first + middle + 1)
    )


def assign_shards(docs: DataFrame, shards: int = 8, runs: int = 64, tolerance: float = 0.02) -> DataFrame:
    """Deal documents into ``shards`` of nearly equal bytes and number each shard's rows.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through unless they are
    named like an added one. A row's size is the UTF-8 bytes of its text plus 1 (null: 1).
    Each shard is cut into ``runs`` key ranges of equal size, the unit of the one exchange,
    and a row's slot is its place within its range after the rows of the ranges before. A
    shard misses its share by at most ``tolerance`` of a range, or one row if rows are larger.

    Adds ``size``, ``shard`` and ``slot`` (from 0 without gaps within the shard).
    """
    added = ("size", "key", "run", "shard", "slot", "place", "before")
    sized = docs.drop(*added).withColumns(
        {"size": (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long"), "key": sort_key()}
    )
    keys = sized.select("key", "size").checkpoint()
    cuts, rows = find_splitters(keys, shards * runs, tolerance)
    rows = [0, *rows]
    offsets = [rows[i] - rows[i - i % runs] for i in range(shards * runs)]
    placed = sized.withColumn("run", _part_of(F.col("key"), cuts))
    before = F.element_at(F.array(*map(F.lit, offsets)), F.col("run") + 1)
    place = F.row_number().over(Window.partitionBy("run").orderBy("key", "doc_id"))
    return (
        placed.withColumn("place", place)
        .withColumn("shard", F.floor(F.col("run") / runs).cast("int"))
        .withColumn("slot", (before + F.col("place") - 1).cast("long"))
        .drop("key", "run", "place")
    )
