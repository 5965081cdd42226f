"""Corpus operators against brute-force versions on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from fareline.llm import decontamination, near_duplicates, personal_data, pieces, quality_rules, repeated_passages, shards
from fareline.llm.queries import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, size string, component string"


def made_up_texts() -> list[str | None]:
    """Invented words: plain texts, copies, near copies, repeated lines, odd and long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(300)]
    plain = [" ".join(rng.choices(words, k=n)) for n in (0, 1, 2, 7, 30, 80, 150, 150, 400, 3000)]
    near = []
    for _ in range(12):
        changed = plain[6].split()
        for _ in range(rng.randint(1, 12)):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        near.append(" ".join(changed))
    lines = "\n".join([plain[4], plain[4], " ", "", plain[5], plain[4]])
    return [*plain, *near, plain[5], plain[5].upper(), lines, None, "", " \n\t", "ab" * 500, "x" * 450, plain[8][:700] + plain[7], "  a  b "]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {10 * i + 3: t for i, t in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns named like those that operators add."""
    return spark.createDataFrame([(i, t, "s", None) for i, t in texts.items()], SCHEMA).repartition(3)


def rows(df, key: str = "doc_id") -> dict:
    found = df.collect()
    assert len({r[key] for r in found}) == len(found)
    return {r[key]: r for r in found}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, width):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    found = rows(near_duplicates.near_duplicates(docs, width))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets
    }


def test_repeats_match_a_count_of_all_windows(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(b[s : s + 400] for b in data.values() for s in range(len(b) - 399))
    expected = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for s in range(len(b) - 399):
            if count[b[s : s + 400]] > 1:
                gone[s : s + 400] = b"\1" * 400
        left = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        expected[i] = (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest())
    found = rows(repeated_passages.remove_repeats(docs))
    assert {i: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for i, r in found.items()} == expected
    assert any(e[1] for e in expected.values())


def test_tokens_are_those_of_the_library(docs, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path())
    for i, r in rows(pieces.encode_texts(docs, tokenizer_path())).items():
        ids = library.encode(texts[i] or "", add_eos=True)
        assert (r.n_tokens, r.token_ids, r.decoded) == (len(ids), ids, library.decode(ids))
    odd = ["日本語 テスト 𝔘", "▁▁a ▁", "\x00", "é" * 90, "aaaa " * 50, "<s>a</s>"]
    assert pieces.MergeEncoder(open(tokenizer_path(), "rb").read()).encode(odd) == [library.encode(t, add_eos=True) for t in odd]


def test_shards_are_even_and_gapless(docs, texts):
    found = rows(shards.assign_shards(docs, 3, runs=4))
    assert {i: r["size"] for i, r in found.items()} == {i: len((t or "").encode()) + 1 for i, t in texts.items()}
    largest = max(r["size"] for r in found.values())
    share = sum(r["size"] for r in found.values()) / 3
    for shard in range(3):
        own = [r for r in found.values() if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - share) <= largest
    assert shards.assign_shards(docs.where("false"), 3).count() == 0


def test_shards_cut_a_large_group_of_copies(spark):
    copies = spark.range(3000).selectExpr("id as doc_id", "'same text' as text")
    counts = [r["count"] for r in shards.assign_shards(copies, 4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) - min(counts) <= 4


def test_rule_measures_match_a_plain_count(docs, texts):
    for i, r in rows(quality_rules.apply_rules(docs)).items():
        words = WORD.findall(texts[i] or "")
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        count = Counter(runs)
        covered = {j for k, run in enumerate(runs) if count[run] > 1 for j in range(k, k + 8)}
        lines = [x for x in (texts[i] or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == expected
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert r.base_failed == failed and not (failed and r.kept)


def test_few_distinct_words_in_texts_of_any_length(spark):
    """Made-up texts of words in random order, so that hardly any run of eight returns."""
    draw = random.Random(5)
    texts = [(n, " ".join(f"word{draw.randrange(kinds)}" for _ in range(n))) for n, kinds in ((1900, 60), (2100, 60), (20000, 200), (20001, 900))]
    found = rows(quality_rules.apply_rules(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {n: r.failed_rule for n, r in found.items()} == {1900: "distinct_words", 2100: "distinct_words", 20000: "distinct_words", 20001: None}


def test_leaks_of_whole_and_changed_passages(spark, texts):
    item = " ".join(texts[53].split()[:40])
    changed = item.split()
    changed[20] = "other"
    held = [(1, f"before it {item.upper()}, and after"), (2, " ".join(["x", *changed, "y"])), (3, " ".join(item.split()[:20])), (4, None), (5, "")]
    docs = spark.createDataFrame(held, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "not in any document at all")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, benchmark).collect()}
    # 36 shingles of which 5 change: 31 of 41 are shared, which is less than 0.8.
    assert set(found) == {(1, 7)} and found[1, 7].similarity == 1.0 and found[1, 7].word_start == 2
    loose = decontamination.find_leaks(docs, benchmark, similarity=0.7)
    assert {(r.doc_id, r.item_id) for r in loose.collect()} == {(1, 7), (2, 7)}


def test_leaks_of_items_shorter_than_a_shingle(spark):
    held = [(1, "one two three four five six seven three four"), (2, "three four"), (3, "four three and more words here")]
    items = [(1, "Three, four"), (2, "seven"), (3, "two three four five six seven"), (4, "three five")]
    docs, benchmark = spark.createDataFrame(held, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.word_start) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1, 2), (1, 2, 6), (1, 3, 1), (2, 1, 0)}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_personal_data_spans(spark):
    """All addresses and numbers are made up for the test."""
    held = {
        1: "a@b.c_d@e.f x@y@z.w 1.2.3.4.5.6.7.8 999.1.1.1.2.3 001.02.255.256",
        2: None,
        3: "",
        4: "4111 1111 1111 1111-1 4111111111111111 +1 (319) 555-5132 +123456789 5500-0000-0000-0004",
        5: "1" * 3000 + " +" + "2" * 20 + " é𝔘 a.b@c.d.e.",
        6: "me 4111 1111 1111 1112 1 2 3 4 5 6 7 8 9 0 1 2 3 4  4111-1111-1111-1111",
    }
    docs = spark.createDataFrame([(i, t, "r") for i, t in held.items()], "doc_id long, text string, row string")
    found = personal_data.find_personal_data(docs)
    for i, r in rows(personal_data.span_lists(found)).items():
        spans = [
            (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
            for k, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, held[i] or "")
            if valid(kind, m[0])
        ]
        assert r.base_spans == ",".join(s for _, _, s in sorted(spans))
        assert set(filter(None, r.base_spans.split(","))) <= set(r.spans.split(","))
    clean = rows(personal_data.redact(found))
    assert clean[2].text is None and clean[3].text == "" and clean[1].row == "r"
    assert clean[1].text.startswith("[EMAIL][EMAIL] x@[EMAIL] [IP].[IP]")


def test_loose_spans_are_judged_by_form_and_context(spark):
    """All addresses and numbers are made up for the test."""
    real = {
        1: ("write to jane.doe at example dot com today", "email", "jane.doe at example dot com"),
        2: ("call (212) 555-0199 now", "phone", "(212) 555-0199"),
        3: ("host 10[.]20[.]30[.]40 is up", "ip", "10[.]20[.]30[.]40"),
        4: ("card 4111.1111.1111.1111 expired", "card", "4111.1111.1111.1111"),
    }
    others = ["on 2025-03-14 we met", "we look at these dot patterns", "part 123-45678 of it", "years 1990-2005 and on", "a price @ 5.99 each", "id 12:30:45:10 of it"]
    texts = [(i, t) for i, (t, _, _) in real.items()] + [(10 + i, t) for i, t in enumerate(others)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = rows(personal_data.span_lists(personal_data.find_personal_data(docs)))
    expected = {i: f"{kind}:{t.index(value)}:{t.index(value) + len(value)}" for i, (t, kind, value) in real.items()}
    assert {i: r.spans for i, r in found.items()} == {i: expected.get(i, "") for i, _ in texts}
    assert all(r.base_spans == "" for r in found.values())


def test_added_spans_are_precise_and_complete(spark):
    """On made-up spans that the trees have not seen."""
    examples = personal_data.made_up_spans(spark, 3000, seed=9)
    found = personal_data.find_personal_data(examples).selectExpr("row.kind", "row.start", "row.stop", "added").collect()
    given = {(n, r.kind, r.start, r.stop) for n, r in enumerate(found) if r.kind is not None}
    added = {(n, x.kind, x.start, x.stop) for n, r in enumerate(found) for x in r.added}
    assert len(given & added) >= 0.93 * len(added) and len(given & added) >= 0.93 * len(given)
