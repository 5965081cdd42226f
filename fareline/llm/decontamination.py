"""Benchmark passages in documents: SimHash of item-sized windows, Hamming blocks, exact comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.session import run_dir

BLOCK_BITS = 4
BLOCKS = 32
#: Two 64-bit fingerprints in 32 blocks: any two that differ in fewer bits than there are
#: blocks agree in one block at least.
RADIUS = BLOCKS - 1


def text_words(text: Column) -> Column:
    """Lower-case words of letters and digits; null texts have none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: str, width: int, stride: int = 1) -> Column:
    """Hashes of every ``stride``-th run of ``width`` words; a shorter text is one run, none if empty."""
    return F.expr(
        f"case when size({words}) = 0 then array() else transform(sequence(0, greatest(0, size({words}) - {width}), {stride}), "
        f"i -> xxhash64(slice({words}, i + 1, {width}))) end"
    )


def simhash(features: str, seed: int) -> Column:
    """64 bits: bit b is set if most of the features, each as often as it occurs, have it set."""
    votes = f"aggregate({features}, 0, (s, h) -> s + 2 * cast(shiftright(xxhash64(h, {seed}), b) & 1 as int) - 1)"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if({votes} > 0, shiftleft(1L, b), 0L))")


def _blocks() -> Column:
    """Each block of the fingerprints with its number, as one value."""
    per = 64 // BLOCK_BITS
    return F.expr(
        f"transform(sequence(0, {BLOCKS - 1}), k -> 16 * k + "
        f"(shiftright(if(k < {per}, print_a, print_b), {BLOCK_BITS} * (k % {per})) & {2**BLOCK_BITS - 1}))"
    )


def _overlap(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two shingle lists, each shingle weighing as often as it occurs."""
    common = (
        f"aggregate(array_intersect({a}, {b}), 0, (s, x) -> s + least(size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))"
    )
    return F.expr(f"transform(array({common}), c -> c / (size({a}) + size({b}) - c))[0]")


def anchor_stride(items: DataFrame, similarity: float) -> int:
    """How many of a document's shingles can be passed over without missing a window.

    A window of n shingles that is similar enough lacks few of the item's; looking at more
    places within it than may be lacking is sure to meet a shared one. The shortest item decides.
    """
    n = "size(item_shingles)"
    lacking = f"floor({n} - 2 * {similarity!r}D / (1 + {similarity!r}D) * {n})"
    least = items.agg(F.min(F.expr(f"floor({similarity!r}D * {n} / ({lacking} + 1))"))).first()[0]
    return max(1, int(least or 1))


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Where documents hold passages of benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. A passage is a window of as many words as the item has. Only
    windows that line up a ``width``-word shingle of the document with the same one of the
    item are fingerprinted: one that shares none has similarity 0. Windows whose fingerprint is
    within 31 of 128 bits of the item's, found over equal blocks, are compared exactly; where
    none of them is a leak, the document's other windows for the item are too. A window is a
    leak if the weighted similarity of the two shingle lists is ``similarity`` or more. Items of fewer than ``width`` words are one shingle, which is looked
    for among the document's runs of that length. Null and empty texts match nothing, equal
    items each match.

    Returns one row for each document and item that match: ``doc_id``, ``item_id``,
    ``word_start`` (first such window from 0) and ``similarity`` (its highest value).
    """
    items = (
        benchmark.select("item_id", text_words(F.col("text")).alias("item_words"))
        .where("size(item_words) > 0")
        .withColumn("item_shingles", shingles("item_words", width))
        .select("item_id", "item_shingles", F.size("item_words").alias("n"), F.explode(F.array("item_words")).alias("w"))
        .withColumns({"print_a": simhash("w", 1), "print_b": simhash("w", 2)})
        .drop("w")
    )
    stride = anchor_stride(items.where(F.col("n") >= width), similarity)
    anchors = items.select("item_id", "n", F.posexplode("item_shingles").alias("item_at", "shingle"))
    words = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    places = words.select("doc_id", F.posexplode(shingles("words", width, stride)).alias("at", "shingle")).withColumn("at", stride * F.col("at"))
    for (length,) in items.where(F.col("n") < width).select("n").distinct().collect():
        runs = words.select("doc_id", F.posexplode(shingles("words", length)).alias("at", "shingle"))
        places = places.union(runs.groupBy("doc_id", "shingle").agg(F.min("at").alias("at")).select("doc_id", "at", "shingle"))
    windows = (
        places.join(anchors, "shingle")
        .select("doc_id", "item_id", "n", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("word_start"))
        .distinct()
    )
    # Stored, so that Spark knows their size: few windows are broadcast and no text is shuffled.
    path = run_dir(docs.sparkSession, "windows")
    windows.write.parquet(path)
    windows = docs.sparkSession.read.parquet(path)
    near = (
        words.join(windows, "doc_id")
        .select("doc_id", "item_id", "word_start", F.expr("slice(words, word_start + 1, n)").alias("window"))
        .withColumns({"print_a": simhash("window", 1), "print_b": simhash("window", 2), "own": shingles("window", width)})
        .drop("window")
        .checkpoint()
    )
    left = near.select("doc_id", "item_id", "word_start", "print_a", "print_b", F.explode(_blocks()).alias("block"))
    right = items.select("item_id", F.col("print_a").alias("item_a"), F.col("print_b").alias("item_b"), F.explode(_blocks()).alias("block"))
    distance = F.bit_count(F.col("print_a").bitwiseXOR(F.col("item_a"))) + F.bit_count(F.col("print_b").bitwiseXOR(F.col("item_b")))
    close = left.join(right, ["item_id", "block"]).where(distance <= RADIUS).select("doc_id", "item_id", "word_start").distinct()
    contents = items.select("item_id", "item_shingles")

    def compared(windows: DataFrame) -> DataFrame:
        exact = windows.select("doc_id", "item_id", "word_start", "own").join(contents, "item_id")
        exact = exact.withColumn("similarity", _overlap("own", "item_shingles")).where(F.col("similarity") >= similarity)
        return exact.select("doc_id", "item_id", "word_start", "similarity")

    pair = ["doc_id", "item_id"]
    first = compared(near.join(close, [*pair, "word_start"])).checkpoint()
    rest = compared(near.join(first.select(*pair).distinct(), pair, "left_anti"))
    best = F.max(F.struct("similarity", (-F.col("word_start")).alias("s"))).alias("best")
    return first.unionByName(rest).groupBy(*pair).agg(best).select(*pair, (-F.col("best.s")).alias("word_start"), "best.similarity")
