"""What each quality filter contributes, in every order in which the filters can be applied."""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A few words, B few distinct words, C many capitals, D symbols, E equal to an earlier text.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
BLANK = re.compile(rb"[\x20\x09-\x0D]")
SLICE_BYTES = 1 << 22
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def word_counts(text: bytes) -> tuple[int, int]:
    """Words and different words of a text, split at ASCII blanks a slice at a time."""
    count, seen, start = 0, set(), 0
    while start < len(text):
        stop = BLANK.search(text, start + SLICE_BYTES)
        stop = stop.start() if stop else len(text)
        words = text[start:stop].split()
        count += len(words)
        seen.update(words)
        start = stop
    return count, len(seen)


def own_failures(text: bytes, code_points: int) -> int:
    """The filters A to D that a text fails, as bits."""
    words, distinct = word_counts(text)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (words < 50, 100 * distinct < 65 * words, 100 * capitals > 5 * code_points, len(text.translate(None, SYMBOLS)) < len(text))
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
        fails, digests = [], []
        for text, length in zip(texts.cast(pa.large_binary()), lengths, strict=True):
            data = text.as_py()
            fails.append(own_failures(data, int(length)))
            digests.append(hashlib.blake2b(data, digest_size=20).digest())
        columns = [batch.column("doc_id"), batch.column("part"), pa.array(fails, pa.int32()), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "fails", "digest"])


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail each combination of filters.

    ``docs`` needs ``doc_id`` (unique), ``text`` and ``source`` (the part; null counts as
    empty), ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Returns ``part``, ``fails``
    (bits in the order of :data:`FILTERS`) and the counts ``n``, ``good`` and ``toxic``.

    Texts never leave the task that reads them: a digest finds equal ones. Of each group of
    equal texts only the first document passes filter E, so the group is counted whole and
    one document is moved to the cell beside. A group of any size is thus a few rows once
    every task has added up its own.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    judged = texts.mapInArrow(_judge, "doc_id long, part string, fails int, digest binary")
    flags = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    kinds = ["part", "fails", "good", "toxic"]
    known = judged.join(flags, "doc_id", "left").fillna(0, ["good", "toxic"])
    groups = known.groupBy("digest", *kinds).agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).checkpoint()
    repeats = F.col("fails").bitwiseOR(F.lit(REPEATED))
    first = groups.groupBy("digest").agg(F.min(F.struct("doc_id", *kinds)).alias("first")).select("first.*")
    moved = first.select("part", F.inline(F.array(F.struct("fails", "good", "toxic", F.lit(1).cast("long").alias("n")), F.struct(repeats.alias("fails"), "good", "toxic", F.lit(-1).cast("long").alias("n")))))
    rows = groups.select("part", repeats.alias("fails"), "good", "toxic", "n").unionByName(moved)
    return rows.groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def subset_survivors(cells: np.ndarray) -> np.ndarray:
    """Documents that survive each subset of the filters: shape (parts, subsets, counts).

    ``cells`` holds the documents per part and combination of failed filters. The subsets are
    walked in Gray-code order, so each step switches one filter on or off. Every cell keeps
    the number of active filters that it fails; only cells whose number leaves or reaches
    zero change the running survivors.
    """
    subsets = cells.shape[1]
    fails = np.arange(subsets)
    active = np.zeros(subsets, dtype=np.int64)
    survivors = cells.sum(axis=1)
    states = np.empty_like(cells)
    states[:, 0] = survivors
    subset = 0
    for step in range(1, subsets):
        bit = step & -step
        subset ^= bit
        touched = fails & bit != 0
        if subset & bit:
            survivors = survivors - cells[:, touched & (active == 0)].sum(axis=1)
            active[touched] += 1
        else:
            active[touched] -= 1
            survivors = survivors + cells[:, touched & (active == 0)].sum(axis=1)
        states[:, subset] = survivors
    return states


def _orders() -> tuple[list[str], np.ndarray, np.ndarray]:
    """Every order of the filters; per order and step the filter's bit and the subset before it."""
    orders = list(permutations(range(len(FILTERS))))
    bits = 1 << np.array(orders)
    return ["".join(FILTERS[i] for i in order) for order in orders], bits, np.cumsum(bits, axis=1) - bits


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, bits, before = _orders()
    bits, before, everything = bits.ravel(), before.ravel(), (1 << len(FILTERS)) - 1
    steps = len(FILTERS)
    for batch in batches:
        cells = np.zeros((len(batch), everything + 1, 3), dtype=np.int64)
        for row, found in enumerate(batch.column("cells").to_pylist()):
            for cell in found:
                cells[row, cell["fails"]] = (cell["n"], cell["good"], cell["toxic"])
        states = subset_survivors(cells)
        lost = states[:, before] - states[:, before | bits]
        kept, removed = states[:, before | bits, 0], lost[:, :, 0]
        failing = states[:, [0], 0] - states[:, bits, 0]
        unique = states[:, everything ^ bits, 0] - states[:, [everything], 0]
        shapley = np.zeros_like(removed)
        for bit in np.unique(bits):
            shapley[:, bits == bit] = removed[:, bits == bit].sum(axis=1, keepdims=True)
        counts = (kept, removed, failing - removed, unique, lost[:, :, 1], lost[:, :, 2], shapley)
        for row, part in enumerate(batch.column("part").to_pylist()):
            columns = [pa.array([part] * len(bits)), pa.array(np.repeat(names, steps)), pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(names)))]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array(c[row]) for c in counts]], ["part", "filter_order", "step", *COUNTS])


def audit_filters(cells: DataFrame) -> DataFrame:
    """Every filter's effect at each step of every order of the filters, per part.

    ``cells`` comes from :func:`failure_cells`. Per part, order and step: documents ``kept``
    after it and ``removed`` by it, failing it but ``redundant`` as removed before,
    ``unique_fails`` that fail no other filter, good and toxic documents lost, and the
    removals of the step's filter added up over all orders (``shapley``). At most 32 cells
    of a part come together; all else is differences between the survivors of subsets.
    """
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    return parts.mapInArrow(_walk, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
