"""Near-duplicate documents by fast similarity sketches, banding and exact set comparison."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm import textbytes as tb
from fareline.llm.components import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BANDS = 40
BAND_ROWS = 6
#: 64-bit words of a document's parity map.
PARITY_WORDS = 32


def text_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles and the text each belongs to, A-Z as a-z.

    A text of fewer words than ``width`` has its whole word sequence as one shingle.
    """
    starts, ends = tb.word_bounds(data, offsets)
    words = tb.span_hashes(data, starts, ends, lower=True)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    mixed = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        ahead = np.zeros(len(words), dtype=np.uint64)
        ahead[: max(0, len(words) - k)] = words[k:]
        if k:
            same = np.zeros(len(words), dtype=bool)
            same[: max(0, len(words) - k)] = owner[k:] == owner[: max(0, len(words) - k)]
            ahead[~same] = 0
        mixed = tb.mix(mixed * tb.BASE + ahead)
    firsts = np.cumsum(counts) - counts
    place = np.arange(len(words)) - firsts[owner]
    full = place <= np.maximum(counts[owner] - width, 0)
    return mixed[full], owner[full]


def sketches(hashes: np.ndarray, owner: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Fast similarity sketch of each text's shingle set, ``size`` coordinates a text.

    In round i every shingle is thrown into one bin of its text and leaves a value
    there; a bin keeps the least value of the first round that reached it. After
    ``size`` such rounds, round ``size + b`` throws all shingles of a text into bin b,
    so every coordinate of a text that has shingles is filled.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    table = np.full(texts * size, empty, dtype=np.uint64)
    live, own = hashes, owner
    for i in range(size):
        if not len(live):
            break
        value = tb.mix(live + tb.salt(i))
        slot = own * size + ((value >> np.uint64(40)) % np.uint64(size)).astype(np.int64)
        fresh = table[slot] == empty
        np.minimum.at(table, slot[fresh], tb.mix(value)[fresh])
        missing = (table.reshape(texts, size) == empty).any(axis=1)
        keep = missing[own]
        live, own = live[keep], own[keep]
    table = table.reshape(texts, size)
    for text in np.unique(own):
        rest = live[own == text]
        for b in np.flatnonzero(table[text] == empty):
            table[text, b] = tb.mix(rest + tb.salt(size + b)).min()
    return table


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text."""
    hashes, owner = text_shingles(data, offsets, width)
    cuts = np.searchsorted(owner, np.arange(len(offsets)))
    return [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def parity_maps(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """A map of 2,048 bits for each text, in which every shingle flips one bit.

    Shingles that two texts share flip the same bits in both, so their maps differ in no
    more bits than there are shingles that only one of them has.
    """
    maps = np.zeros(texts * PARITY_WORDS, dtype=np.uint64)
    place = owner * PARITY_WORDS + (hashes % np.uint64(PARITY_WORDS)).astype(np.int64)
    np.bitwise_xor.at(maps, place, np.uint64(1) << (hashes >> np.uint64(58)))
    return maps


def _fingerprint_batches(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in tb.chunks(batch.column("text")):
                texts = len(offsets) - 1
                sets = shingle_sets(data, offsets, width)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                owner = np.repeat(np.arange(texts), sizes)
                hashes = np.concatenate(sets)
                table = sketches(hashes, owner, texts, bands * rows)
                keys = np.zeros((texts, bands), dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
                for r in range(rows):
                    keys = tb.mix(keys * tb.BASE + table[:, r::rows])
                one = np.array([tb.mix(s).sum(dtype=np.uint64) for s in sets]).astype(np.uint64)
                two = np.array([tb.mix(s * tb.BASE).sum(dtype=np.uint64) for s in sets]).astype(np.uint64)
                band_lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(texts + 1, dtype=np.int32) * bands), pa.array(keys.ravel().view(np.int64))
                )
                parity = pa.ListArray.from_arrays(
                    pa.array(np.arange(texts + 1, dtype=np.int32) * PARITY_WORDS), pa.array(parity_maps(hashes, owner, texts).view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, texts).cast(pa.int64()),
                        pa.array(sizes),
                        pa.array(one.view(np.int64)),
                        pa.array(two.view(np.int64)),
                        band_lists,
                        parity,
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "parity"],
                )

    return run


def _confirm_batches(width: int, percent: int):
    """Keep the pairs whose full shingle sets overlap enough."""

    def shingle_set(text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        return np.unique(text_shingles(data, np.array([0, len(data)]), width)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_id, known = None, None
        for batch in batches:
            keep = []
            for b, left, right in zip(batch.column("b").to_pylist(), batch.column("text_a"), batch.column("text_b"), strict=True):
                if b != known_id:
                    known_id, known = b, shingle_set(right.as_py() or "")
                own = shingle_set(left.as_py() or "")
                common = len(own) + len(known) - len(np.union1d(own, known))
                keep.append(100 * common >= percent * (len(own) + len(known) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    left = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_confirm_batches(width, percent), "a long, b long")


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links of the same groups, fewer of them: each document and its partners to the smallest partner.

    For links (a, b) to the smallest document ``b`` of a band, so no list is longer than there are bands.
    """
    partners = links.groupBy("a").agg(F.collect_set("b").alias("partners"))
    return partners.select(F.explode(F.array_append("partners", F.col("a"))).alias("a"), F.array_min("partners").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Words are runs of non-blank characters, A-Z as a-z. Null, empty and
    blank texts have no shingles and are linked with nothing.

    Documents of equal sets are one class. Class representatives that share a band of
    their sketches are candidates: each is compared with the smallest one of the band,
    which joins a large group by few comparisons. Then the candidates of one band that are
    still in different groups are compared with each other, first by maps of 2,048 bits
    whose distance rules out most pairs below the threshold and never a link. Every link
    is confirmed on the full sets. With the default 40 bands of 6 coordinates a pair at
    the threshold shares a band with probability over 0.99999.

    Returns ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest document
    reachable over links) and ``kept`` (whether the document is that one).
    """
    docs = docs.select("doc_id", "text")
    prints = docs.mapInArrow(
        _fingerprint_batches(width, bands, band_rows),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, parity array<long>",
    ).checkpoint()
    classes = (
        prints.where("n_shingles > 0")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
        .select("set_a", "set_b", "n_shingles", F.col("first.doc_id").alias("doc_id"), F.col("first.bands").alias("bands"))
        .checkpoint()
    )
    rows = classes.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    rows = rows.join(shared.select("band", "b"), "band").checkpoint()
    stars = rows.where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    links = _confirmed(stars, docs, width, percent)
    groups = connected_components(_to_smallest(links)).checkpoint()

    placed = rows.join(groups, F.col("node") == F.col("doc_id"), "left").select(
        "band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = placed.groupBy("band").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    open_rows = placed.join(mixed.select("band"), "band", "left_semi")
    # One column a word keeps the code that compares a pair small enough to be compiled.
    parity = prints.select("doc_id", *(F.col("parity")[k].alias(f"p{k}") for k in range(PARITY_WORDS)))
    open_rows = open_rows.join(parity, "doc_id")
    x, y = open_rows.alias("x"), open_rows.alias("y")
    unequal = " + ".join(f"bit_count(x.p{k} ^ y.p{k})" for k in range(PARITY_WORDS))
    rest = (
        x.join(y, F.expr("x.band = y.band and x.doc_id > y.doc_id and x.component <> y.component"))
        .where(f"100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)")
        .where(f"{100 + percent} * ({unequal}) <= {100 - percent} * (x.n_shingles + y.n_shingles)")
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
        .join(stars, ["a", "b"], "left_anti")
    )
    more = _confirmed(rest, docs, width, percent).checkpoint()
    joined = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    by_set = (
        classes.join(joined, F.col("node") == F.col("doc_id"), "left")
        .select("set_a", "set_b", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
    found = prints.drop("bands", "parity").join(by_set, ["set_a", "set_b", "n_shingles"], "left")
    return found.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
