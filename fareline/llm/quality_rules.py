"""Rule-based document quality: text measures and a short-circuit cascade of rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text: a condition over ``text`` and the measures, and the
    measure whose size says how much work one evaluation takes."""

    name: str
    fails: str
    work: str


#: Rejections beyond the base rules. ``chars`` counts code points, ``words`` words. The
#: distinct words of a text grow about with the square root of its length, so from 2,000 words
#: on (100 distinct ones) the bound does too.
RULES = (
    Rule("symbols", "10 * n_symbols > word_chars", "1"),
    Rule("duplicate_lines", "2 * n_dup_lines > size(split(body, '\\n'))", "n_words"),
    Rule("shouting", "2 * length(regexp_replace(body, '[^\\\\p{Lu}]', '')) > word_chars", "2 * length(body)"),
    Rule("exclamation", "length(body) - length(translate(body, '!', '')) > n_words", "length(body)"),
    Rule("word_length", "word_chars > 20 * n_words or word_chars < 2 * n_words", "1"),
    Rule("distinct_words", "size(array_distinct(words)) < least(n_words / 20, sqrt(5 * n_words))", "4 * n_words"),
)


def repeated_words(words: str, window: int = WINDOW) -> Column:
    """How many words of an array lie in a run of ``window`` words found twice or more.

    Runs are compared by 64-bit hash. Arrays without any repeated run, by far the most,
    need no sort.
    """
    hashes = f"transform(sequence(0, size(w) - {window}), i -> xxhash64(slice(w, i + 1, {window})))"
    repeats = "filter(s, (x, k) -> x.h <=> get(s, k - 1).h or x.h <=> get(s, k + 1).h)"
    starts = f"transform(array(array_sort(transform(h, (x, i) -> struct(x as h, i as i)))), s -> array_sort(transform({repeats}, x -> x.i)))[0]"
    covered = f"aggregate(transform(p, (x, k) -> least({window}, coalesce(get(p, k + 1) - x, {window}))), 0L, (a, x) -> a + x)"
    found = f"case when size(array_distinct(h)) = size(h) then 0L else transform(array({starts}), p -> {covered})[0] end"
    return F.expr(
        f"case when size({words}) <= {window} then 0L else "
        f"transform(array({words}), w -> transform(array({hashes}), h -> {found})[0])[0] end"
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts that the rules use, for every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and null texts count
    as empty. Returns ``doc_id``, ``body`` (the text), ``words``, ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words in repeated 8-word runs).
    """
    body = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    split = body.withColumn("words", F.array_remove(F.split("body", "[ \\t\\n\\x0B\\f\\r]+"), ""))
    lines = F.filter(F.split("body", "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    return split.select(
        "doc_id",
        "body",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("body", BLANKS, "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words("words").alias("n_repeat_words"),
    )


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, fraction: float = 0.01) -> list[Rule]:
    """The rules, most rejections per unit of work first, as a sample of rows has them.

    The order sets only how much work is done, never which texts are rejected. On an
    empty sample the given order stands.
    """
    totals = [F.sum(F.expr(f"case when {r.fails} then 1D else 0D end")).alias(f"hits{i}") for i, r in enumerate(rules)]
    work = [F.sum(F.expr(f"double({r.work})")).alias(f"work{i}") for i, r in enumerate(rules)]
    seen = text_measures(docs.sample(fraction, seed=7)).agg(*totals, *work).first()
    gain = [(seen[f"hits{i}"] or 0.0) / max(seen[f"work{i}"] or 0.0, 1.0) for i in range(len(rules))]
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain[i])]


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Measure every text and reject the poor ones.

    The base rules reject texts of fewer than ``min_words`` words and those with more than
    ``max_repeated`` % of their words in repeated runs. Others go through ``rules`` until
    one rejects them; later rules are not evaluated for a rejected text. Returns ``doc_id``,
    the measures, ``base_failed``, ``failed_rule`` (null if none) and ``kept``.
    """
    plain = docs.select("doc_id", "text")
    measures = text_measures(plain)
    ordered = order_rules(plain, rules)
    base = F.expr(f"n_words < {min_words} or 100 * n_repeat_words > {max_repeated} * n_words")
    failed = F.when(F.col("base_failed"), F.lit("base"))
    for rule in ordered:
        failed = failed.when(F.expr(rule.fails), F.lit(rule.name))
    judged = measures.withColumn("base_failed", base).withColumn("failed_rule", failed)
    return judged.withColumn("kept", F.isnull("failed_rule")).drop("body", "words")
