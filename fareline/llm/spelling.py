"""Words that differ by one letter, found by products of letter-count blocks, and their usual form."""

from __future__ import annotations

import math
import re
import sys
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SLICE = 1 << 20
HELD_WORDS = 300_000
TILE = 1 << 22
HOME, SAME_LENGTH, LONGER = range(3)


def text_runs(text: str) -> Counter[str]:
    """How often each run of letters occurs, A-Z in lower case; long texts a slice at a time."""
    found: Counter[str] = Counter()
    text, start = text.translate(LOWER), 0
    while start < len(text):
        stop = min(start + SLICE, len(text))
        while stop < len(text) and RUN.match(text, stop - 1) and RUN.match(text, stop):
            stop = RUN.match(text, stop).end()
        found.update(RUN.findall(text, start, stop))
        start = stop
    return found


def _count_words(misspelt: int, shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])
            words.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                start = zlib.crc32(b"%d:" % doc_id)
                for word, n in text_runs(text.as_py()).items():
                    drawn = zlib.crc32(word.encode(), start)
                    if drawn % misspelt == 0:
                        gone = drawn % len(word)
                        word = word[:gone] + word[gone + 1 :]
                    if len(word) >= shortest:
                        words[word] += n
                if len(words) > HELD_WORDS:
                    yield flush()
        if words:
            yield flush()

    return run


def corpus_words(docs: DataFrame, misspelt: int = 97, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts.

    Words are runs of Latin letters, A-Z in lower case. For one in ``misspelt`` pairs of a
    document and a run, chosen by a checksum, the run loses one letter: spelling errors of a
    known kind. Words of fewer than ``shortest`` letters or ``rarest`` occurrences are left
    out. Every task adds up its own words before they are shuffled.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_words(misspelt, shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def letter_groups(words: DataFrame) -> tuple[str, str, int]:
    """Letters and, at the same place, the digit of each one's group; and the number of groups.

    A block holds the words of one length with equal numbers of letters from every group.
    Four times as many words mean one group more, so the blocks keep about their size. The
    letters are dealt out, most frequent first, so that the groups are equally frequent.
    """
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''")
    table = letters.groupBy("letter").count().orderBy(F.desc("count"), "letter").collect()
    groups = min(9, max(2, 3 + math.ceil(math.log(max(words.count(), 1) / 250_000, 4))))
    load, chosen = [0] * groups, []
    for row in table:
        least = load.index(min(load))
        load[least] += row["count"]
        chosen.append(str(least))
    return "".join(r["letter"] for r in table), "".join(chosen), groups


def block_copies(words: DataFrame) -> DataFrame:
    """Each word in its own block and in those where words one letter away from it may be at home.

    Replacing a letter moves one letter from a group to another or changes no group's
    number; deleting one lowers one number. Of two blocks of one length only one is visited,
    so every pair of words meets once. Adds ``block`` and ``role``.
    """
    letters, digits, groups = letter_groups(words)
    # A place for every group, then the length.
    dealt = F.translate("word", letters, digits)
    sizes = [F.length(dealt) - F.length(F.translate(dealt, str(g), "")) for g in range(groups)]

    def visit(change: dict[int, int], role: int) -> Column:
        moved = [F.col("sizes")[g] + change.get(g, 0) for g in range(groups)]
        possible = [F.col("sizes")[g] + step >= 0 for g, step in change.items() if step < 0]
        entry = F.struct(F.array(*moved).alias("block"), F.lit(role).alias("role"))
        return F.when(possible[0], entry) if possible else entry

    visits = [visit({}, HOME)]
    visits += [visit({a: 1, b: -1}, SAME_LENGTH) for a in range(groups) for b in range(a + 1, groups)]
    visits += [visit({g: -1}, LONGER) for g in range(groups)]
    sized = words.withColumn("sizes", F.array(*sizes))
    return sized.select("word", "n", F.inline(F.array_compact(F.array(*visits))))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a word per row."""
    return np.array(words, dtype=str).view(np.uint32).reshape(len(words), -1)


def _letter_counts(codes: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(codes)), codes.shape[1])
    cells = rows * len(alphabet) + np.searchsorted(alphabet, codes.ravel())
    return np.bincount(cells, minlength=len(codes) * len(alphabet)).reshape(len(codes), -1).astype(np.float32)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows differ by exactly one letter: replaced, or inserted in the longer word."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(axis=1) == 1
    ones = np.ones((len(short), 1), dtype=bool)
    before = np.hstack([ones, np.logical_and.accumulate(short == long[:, :width], axis=1)])
    after = np.hstack([np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1)[:, ::-1], ones])
    return (before & after).any(axis=1)


def near_pairs(home: np.ndarray, guests: np.ndarray, same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``home`` and ``guests`` that are one edit apart.

    One matrix product per tile gives the squared distances of all letter counts. One edit
    changes them by at most two, so only such pairs are compared letter by letter. With
    ``same`` both are one block and each pair is given once.
    """
    alphabet = np.unique(np.concatenate([home.ravel(), guests.ravel()]))
    a, b = _letter_counts(home, alphabet), _letter_counts(guests, alphabet)
    one = lambda x: np.ones((len(x), 1), dtype=np.float32)
    square = lambda x: (x * x).sum(axis=1, keepdims=True)
    a, b = np.hstack([-2 * a, square(a), one(a)]), np.hstack([b, one(b), square(b)]).T
    left, right = [], []
    step = max(1, TILE // max(1, len(guests)))
    for top in range(0, len(home), step):
        first = top if same else 0
        i, j = np.nonzero(a[top : top + step] @ b[:, first:] < 2.5)
        i, j = i + top, j + first
        if same:
            i, j = i[i < j], j[i < j]
        apart = one_edit(home[i], guests[j])
        left.append(i[apart])
        right.append(j[apart])
    return np.concatenate(left), np.concatenate(right)


def _near_in_block(table: pa.Table) -> pa.Table:
    """Each word's near words within one block: how many, and the most frequent one."""
    role, n = table.column("role").to_numpy(), table.column("n").to_numpy()
    order = np.argsort(role, kind="stable")
    words, n = [table.column("word")[i].as_py() for i in order.tolist()], n[order]
    cuts = np.searchsorted(role[order], [HOME, SAME_LENGTH, LONGER, LONGER + 1]).tolist()
    lefts, rights = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if cuts[1]:
        home = _letters(words[: cuts[1]])
        for kind in (HOME, SAME_LENGTH, LONGER):
            if cuts[kind] < cuts[kind + 1]:
                guests = home if kind == HOME else _letters(words[cuts[kind] : cuts[kind + 1]])
                i, j = near_pairs(home, guests, kind == HOME)
                lefts.append(i)
                rights.append(j + cuts[kind])
    own = np.concatenate([*lefts, *rights])
    near = np.concatenate([*rights, *lefts])
    place = np.empty(len(words), dtype=np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    ranked = np.lexsort((place[near], -n[near], own))
    own, near = own[ranked], near[ranked]
    first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else np.empty(0, np.int64)
    return pa.table(
        {
            "word": pa.array([words[i] for i in own[first]], pa.string()),
            "n_near": pa.array(np.diff(np.r_[first, len(own)]), pa.int64()),
            "near": pa.array([words[i] for i in near[first]], pa.string()),
            "near_n": pa.array(n[near[first]], pa.int64()),
        }
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word``, its number of near words ``n_near`` and the most frequent of them (``form``, ``form_n``).

    Words are near if they differ by exactly one inserted, deleted or replaced letter. Among
    near words of equal frequency the first in code-point order is taken. Words without a
    near one have no row.
    """
    found = block_copies(words).groupBy("block").applyInArrow(_near_in_block, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return merged.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))


def spelling_variants(docs: DataFrame, **limits: int) -> DataFrame:
    """Group the words of a corpus by their usual form.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and null texts have no
    words. ``limits`` are those of :func:`corpus_words`. A word's ``form`` is its most frequent
    near word if that is at least twice as frequent, and ``root`` is where following forms
    ends. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Each step doubles the frequency at least, so a chain is short; its steps are joined two,
    four, eight at a time.
    """
    shared_dir(docs.sparkSession)
    words = corpus_words(docs, **limits).checkpoint()
    linked = words.join(near_words(words), "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0).cast("long")))
    usual = F.col("form_n") >= 2 * F.col("n")
    linked = linked.select("word", F.when(usual, F.col("form")).alias("form"), "n", "n_near", F.when(usual, F.col("form_n")).alias("form_n")).checkpoint()
    most = linked.agg(F.max("n")).first()[0] or 1
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2.0, math.log2(most) + 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
