"""Document quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm import textbytes as tb

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = (
    "words", "word_bytes", "upper", "digits", "marks", "symbols", "shouts", "bars", "distinct_words", "repeated_next", "repeated_lines",
)
BINS = 24
PAIR_BINS = 6


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, dtype=np.int64)
    for kind, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"#*$%&<>@\\^~=+{}[]_/", b"!", b"|"), 1):
        kinds[list(members)] = kind
    return kinds


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of :data:`FEATURES` per text: counts as logarithms, the rest as shares."""
    texts = len(offsets) - 1
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    kinds = np.bincount(owner * 7 + _byte_kinds()[data], minlength=texts * 7).reshape(texts, 7)
    starts, ends = tb.word_bounds(data, offsets)
    words = tb.span_hashes(data, starts, ends)
    cuts = np.searchsorted(starts, offsets)
    count = np.diff(cuts)
    least = np.maximum(count, 1)
    inside = np.bincount(np.searchsorted(offsets, starts, side="right") - 1, weights=ends - starts, minlength=texts)
    out = np.zeros((texts, len(FEATURES)))
    out[:, 0] = np.log1p(count)
    out[:, 1] = inside / least
    out[:, 2:8] = kinds[:, 1:] / np.maximum(inside, 1)[:, None]
    for i in range(texts):
        own = words[cuts[i] : cuts[i + 1]]
        out[i, 8] = len(np.unique(own)) / np.sqrt(least[i])
        out[i, 9] = np.count_nonzero(own[1:] == own[:-1]) / least[i]
        lines = [x for x in data[offsets[i] : offsets[i + 1]].tobytes().split(b"\n") if x]
        out[i, 10] = 1 - len(set(lines)) / max(len(lines), 1)
    return out


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges and lookup tables: one per feature, one per chosen pair of features."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1, by adding up the table entries of each row's bins."""
        fine, coarse = binned(rows, self.edges), binned(rows, self.pair_edges)
        total = self.base + self.tables[np.arange(rows.shape[1]), fine].sum(axis=1)
        for table, (a, b) in zip(self.pair_tables, self.pairs, strict=True):
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def binned(rows: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(edges)], axis=1)


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1.0)


def _shallow_tree(slope: np.ndarray, weight: np.ndarray, cuts: int = 2) -> np.ndarray:
    """Values per bin of a tree of ``cuts`` splits, fitted to summed gradients and weights."""
    bounds = [0, len(slope)]
    for _ in range(cuts):
        best = (1e-9, 0)
        for a, b in zip(bounds, bounds[1:], strict=False):
            left, weights = np.cumsum(slope[a:b])[:-1], np.cumsum(weight[a:b])[:-1]
            if len(left):
                all_slope, all_weight = slope[a:b].sum(), weight[a:b].sum()
                gain = _gain(left, weights) + _gain(all_slope - left, all_weight - weights) - _gain(all_slope, all_weight)
                best = max(best, (float(gain.max()), a + int(gain.argmax()) + 1))
        if not best[1]:
            break
        bounds = sorted({*bounds, best[1]})
    out = np.zeros(len(slope))
    for a, b in zip(bounds, bounds[1:], strict=False):
        out[a:b] = slope[a:b].sum() / (weight[a:b].sum() + 1.0)
    return out


def fit_additive(rows: np.ndarray, labels: np.ndarray, passes: int = 150, rate: float = 0.15, n_pairs: int = 6) -> AdditiveModel:
    """Boost one shallow tree per feature in turn, then one per pair in turn.

    Each tree sees a single feature's bins (or a pair's cells), so all trees of a feature
    add up to one table. Pairs are those whose cells explain most of what the single
    features leave. With one label only, the model gives that label's smoothed share.
    """
    edges = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) if len(c) else np.zeros(0) for c in rows.T]
    pair_edges = [np.unique(np.quantile(c, np.arange(1, PAIR_BINS) / PAIR_BINS)) if len(c) else np.zeros(0) for c in rows.T]
    fine, coarse = binned(rows, edges), binned(rows, pair_edges)
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    width = rows.shape[1]
    tables = np.zeros((width, BINS))
    total = np.full(len(rows), base)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - p, size), np.bincount(cells, p * (1 - p), size)

    if not 0 < labels.sum() < len(labels):
        return AdditiveModel(edges, pair_edges, base, tables, [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    for _ in range(passes):
        for i in range(width):
            step = rate * _shallow_tree(*sums(fine[:, i], BINS))
            tables[i] += step
            total += step[fine[:, i]]
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in combinations(range(width), 2)}
    worth = {pair: float(_gain(*sums(c, PAIR_BINS**2)).sum()) for pair, c in cells.items()}
    pairs = sorted(worth, key=lambda pair: -worth[pair])[:n_pairs]
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(passes // 5):
        for k, pair in enumerate(pairs):
            slope, weight = (s.reshape(PAIR_BINS, PAIR_BINS) for s in sums(cells[pair], PAIR_BINS**2))
            across = _shallow_tree(slope.sum(axis=1), weight.sum(axis=1), 1)
            cut = int(np.flatnonzero(np.diff(across))[0]) + 1 if np.any(np.diff(across)) else PAIR_BINS
            step = np.zeros((PAIR_BINS, PAIR_BINS))
            for part in (slice(0, cut), slice(cut, PAIR_BINS)):
                step[part] = rate * _shallow_tree(slope[part].sum(axis=0), weight[part].sum(axis=0), 1)
            pair_tables[k] += step
            total += step.ravel()[cells[pair]]
    return AdditiveModel(edges, pair_edges, base, tables, pairs, pair_tables)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in tb.chunks(batch.column("text")):
            rows = text_features(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(rows)), lists], ["label", "features"])


def fit_quality(labelled: DataFrame) -> AdditiveModel:
    """Fit the model to ``text`` and ``label`` (1 good, 0 poor).

    Every given row is used and its few features reach the driver, so pass a sample of
    bounded size. Rows with a null text or label are left out.
    """
    labelled = labelled.select("text", F.col("label").cast("int").alias("label")).dropna()
    found = labelled.mapInArrow(_feature_batches, "label int, features array<double>").collect()
    rows = np.array([r["features"] for r in found], dtype=np.float64).reshape(len(found), len(FEATURES))
    order = np.lexsort(rows.T)
    return fit_additive(rows[order], np.array([r["label"] for r in found], dtype=np.float64)[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """The probability that each text is good: ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in tb.chunks(batch.column("text")):
                scores = model.score(text_features(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(scores)), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
