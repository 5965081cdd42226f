"""Long byte strings that occur more than once in a corpus, found exactly and removed."""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm import textbytes as tb
from fareline.session import run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM = 48
CELL = 64


def window_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For every window of ``length`` bytes inside a text, the place of its anchor.

    The anchor is the 48-byte gram with the least hash in the window, the first on a tie,
    so equal windows have their anchor at the same distance. Consecutive windows with one
    anchor are one row: text, anchor, first and last window start, and the gram's hash.
    """
    gram, none = min(GRAM, length), tuple(np.zeros(0, np.int64) for _ in range(4))
    starts = np.arange(max(0, len(data) - gram + 1))
    width = length - gram + 1
    if len(starts) < width:
        return (*none, np.zeros(0, np.uint64))
    hashes = tb.span_hashes(data, starts, starts + gram)
    bits = np.uint64(int(len(starts)).bit_length())
    keys = (hashes >> bits << bits) | starts.astype(np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    first = np.arange(len(keys) - width + 1)
    least = np.minimum(back[first], ahead[first + width - 1])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.searchsorted(offsets, first, side="right") - 1
    inside = first + length <= offsets[owner + 1]
    first, anchor, owner = first[inside], anchor[inside], owner[inside]
    if not len(first):
        return (*none, np.zeros(0, np.uint64))
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (np.diff(first) != 1)])
    last = np.r_[new[1:], len(first)] - 1
    return owner[new], anchor[new], first[new], first[last], hashes[anchor[new]]


def _each_chunk(work: Callable, names: list[str]):
    """Run ``work(batch, data, offsets)``, which gives columns, over chunks of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in tb.chunks(batch.column("text")):
                columns = work(batch.slice(first, len(offsets) - 1), data, offsets)
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return run


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)


def _listed(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, and the row of each."""
    lists = batch.column(name)
    sizes = np.diff(lists.offsets.to_numpy())
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False)


def _digests(batch, data, offsets):
    digests = [hashlib.sha256(data[a:b].tobytes()).hexdigest() for a, b in zip(offsets, offsets[1:], strict=False)]
    return _ids(batch), np.diff(offsets), digests


def _anchor_rows(length: int):
    def work(batch, data, offsets):
        owner, anchor, _, _, grams = window_anchors(data, offsets, length)
        kept = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else np.zeros(0, np.int64)
        return _ids(batch)[owner[kept]], (anchor - offsets[owner])[kept], grams[kept].view(np.int64)

    return work


def _cells(batch, data, offsets, length: int) -> tuple[np.ndarray, ...]:
    """Window starts near the listed anchors, in cells of 64 by their distance to the anchor.

    Gives text, first and last window start, and distance class of each cell.
    """
    owner, anchor, first, last, _ = window_anchors(data, offsets, length)
    row, wanted = _listed(batch, "anchors")
    chosen = np.isin(anchor, wanted + offsets[row])
    owner, anchor, first, last = owner[chosen], anchor[chosen], first[chosen], last[chosen]
    low, high = (anchor - last) // CELL, (anchor - first) // CELL
    count = high - low + 1
    at = np.repeat(np.arange(len(owner)), count)
    cell = low[at] + np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    start = np.maximum(first[at], anchor[at] - cell * CELL - CELL + 1)
    stop = np.minimum(last[at], anchor[at] - cell * CELL)
    return owner[at], start, stop, anchor[at] - cell * CELL, cell


def _cell_rows(length: int):
    """Per cell the hash of all bytes that its windows cover, and of those that all of them share."""

    def work(batch, data, offsets):
        owner, start, stop, end, cell = _cells(batch, data, offsets, length)
        salt = tb.mix(cell.astype(np.uint64) + np.uint64(1))
        core = tb.span_hashes(data, end, end - CELL + 1 + length) ^ salt
        hull = tb.mix(tb.span_hashes(data, start, stop + length) ^ tb.mix(core + (end - start).astype(np.uint64)))
        return _ids(batch)[owner], start - offsets[owner], stop - offsets[owner], core.view(np.int64), hull.view(np.int64)

    return work


def _window_rows(length: int):
    def work(batch, data, offsets):
        row, start = _listed(batch, "starts")
        _, stop = _listed(batch, "stops")
        count = stop - start + 1
        at = np.repeat(np.arange(len(row)), count)
        own = start[at] + np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        begin = own + offsets[row[at]]
        return _ids(batch)[row[at]], own, tb.span_hashes(data, begin, begin + length).view(np.int64)

    return work


def _cut_rows(length: int):
    def work(batch, data, offsets):
        row, start = _listed(batch, "starts")
        _, stop = _listed(batch, "stops")
        removed = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(removed, start + offsets[row], 1)
        np.add.at(removed, stop + length + offsets[row], -1)
        gone = np.cumsum(removed[:-1]) > 0
        edge = gone & ~np.r_[False, gone[:-1]]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        edge[inner] = gone[inner]
        sums, edges = np.r_[0, np.cumsum(gone)], np.r_[0, np.cumsum(edge)]
        left = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
        return _ids(batch), np.diff(sums[offsets]), np.diff(edges[offsets]), pa.array(left, pa.binary())

    return work


def bucketed_texts(docs: DataFrame) -> DataFrame:
    """The documents, stored in the shared folder in buckets of ``doc_id``.

    Joins on ``doc_id`` then read the texts where they lie: only the other side is shuffled.
    """
    spark = docs.sparkSession
    buckets, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"texts_{uuid.uuid4().hex}"
    stored = docs.repartition(buckets, "doc_id").write.option("path", run_dir(spark, "texts")).option("compression", "zstd")
    stored.bucketBy(buckets, "doc_id").saveAsTable(name)
    texts = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # Only the name: the files of a table with a path stay.
    return texts


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored, null texts
    count as empty. Texts are taken as UTF-8 bytes; a string may lie in the same document
    or overlap its other place, but never reaches over a document's end.

    Equal texts are found by their digest and one of each goes on. Every window has an
    anchor that depends on its content alone, so repeated windows meet at equal anchors.
    Around anchors found more than once, windows are compared 64 at a time: if all bytes
    that they cover occur twice, all are repeated; if not even the bytes that they share
    do, none is; the cells in between are compared window by window.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept`` (the remaining bytes; null if none or all were removed).
    """
    docs = bucketed_texts(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    digests = docs.mapInArrow(_each_chunk(_digests, ["doc_id", "n_bytes", "sha"]), "doc_id long, n_bytes long, sha string").checkpoint()
    classes = digests.where(F.col("n_bytes") >= length).groupBy("sha").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")).checkpoint()

    anchors = docs.mapInArrow(_each_chunk(_anchor_rows(length), ["doc_id", "anchor", "gram"]), "doc_id long, anchor long, gram long")
    anchors = anchors.join(classes.select("doc_id"), "doc_id", "left_semi").checkpoint()
    shared = anchors.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    shared = anchors.join(shared, "gram").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    cell_schema = "doc_id long, start long, stop long, core long, hull long"
    cells = docs.join(shared, "doc_id").mapInArrow(_each_chunk(_cell_rows(length), ["doc_id", "start", "stop", "core", "hull"]), cell_schema).checkpoint()

    one = F.min(F.struct("doc_id", "start", "stop")).alias("one")
    hulls = cells.groupBy("core", "hull").agg(F.count("*").alias("n"), one).checkpoint()
    solid = cells.join(hulls.where("n > 1").select("core", "hull"), ["core", "hull"], "left_semi").select("doc_id", "start", "stop")
    unclear = hulls.groupBy("core").agg(F.count("*").alias("hulls"), F.min("n").alias("least")).where("hulls > 1 and least = 1")
    unclear = hulls.join(unclear.select("core"), "core", "left_semi").select("one.*")
    listed = [F.collect_list(F.struct("start", "stop")).alias("spans")]
    spans = lambda df: df.groupBy("doc_id").agg(*listed).select("doc_id", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))
    windows = docs.join(spans(unclear), "doc_id").mapInArrow(_each_chunk(_window_rows(length), ["doc_id", "start", "hash"]), "doc_id long, start long, hash long").checkpoint()
    again = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    single = windows.join(again, "hash", "left_semi").select("doc_id", "start", F.col("start").alias("stop"))

    cut_schema = "doc_id long, n_removed long, n_spans long, kept binary"
    cut = docs.join(spans(solid.union(single)), "doc_id").mapInArrow(_each_chunk(_cut_rows(length), ["doc_id", "n_removed", "n_spans", "kept"]), cut_schema)
    # Hashed before the join, so that a caller who drops the remaining bytes does not shuffle them.
    cut = cut.withColumn("cut_sha", F.sha2("kept", 256))
    whole = F.col("copies") > 1
    found = digests.join(classes.select("sha", "copies"), "sha", "left").join(cut, "doc_id", "left")
    return found.select(
        "doc_id",
        "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(whole, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("cut_sha", "sha")).alias("kept_sha256"),
        F.when(~whole, F.col("kept")).alias("kept"),
    )
