"""Filter audit, packing and spelling variants against brute-force versions on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from fareline.llm import filter_audit, packing, spelling
from fareline.llm.queries import BYTE_VOCABULARY, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented words with capitals, symbols and accents; copies, empty and long texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdé", k=rng.randint(3, 7))) for _ in range(60)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.choice((5, 49, 50, 51, 60, 90)))) for _ in range(40)]
    texts += [t.title() for t in texts[:8]] + [t + " # |" for t in texts[5:12]] + texts[3:20] + texts[10:15]
    return [*texts, None, "", None, " \n\t", "Ab" * 700, " ".join(rng.choices(words, k=4000)), "ÀÉ<|endoftext|>é", "a\x00b \U0001d518 日本"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {7 * i + 1: t for i, t in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns named like those that the operators add."""
    rows = [(i, t, [None, "", "x", "y"][i % 4], 0, "w") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, fails int, word string").repartition(3)


def fails(text: str) -> set[str]:
    words = WORD.findall(text)
    return {
        name
        for name, failed in {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
        }.items()
        if failed
    }


def test_filter_audit_matches_filtering_in_every_order(spark, docs, texts):
    labels = {i: (i % 2, int(i % 5 == 0)) for i in list(texts)[::2]}
    seen, failing = set(), {}
    for i in sorted(texts):
        text = texts[i] or ""
        failing[i] = fails(text) | ({"E"} if text in seen else set())
        seen.add(text)
    parts = defaultdict(list)
    for i in texts:
        parts[["", "", "x", "y"][i % 4]].append(i)
    expected = {}
    for part, members in parts.items():
        removals: Counter[str] = Counter()
        for order in permutations("ABCDE"):
            left = set(members)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failing[i]}
                all_failing = {i for i in members if f in failing[i]}
                left -= gone
                removals[f] += len(gone)
                unique = sum(failing[i] == {f} for i in members)
                good, toxic = (sum(labels.get(i, (0, 0))[k] for i in gone) for k in (0, 1))
                expected[part, "".join(order), step] = (len(left), len(gone), len(all_failing - gone), unique, good, toxic)
        for (p, order, step), row in list(expected.items()):
            if p == part:
                expected[p, order, step] = (*row, removals[order[step - 1]])
    table = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(filter_audit.failure_cells(docs, table)).collect()
    assert len(found) == len(expected) == 3 * 600
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == expected


def test_filter_audit_of_no_documents(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.failure_cells(docs.where("false"), none)).count() == 0


def test_word_counts_over_slices(monkeypatch):
    monkeypatch.setattr(filter_audit, "SLICE_BYTES", 5)
    assert filter_audit.word_counts(b" aa bb\taa\n\x0bcccccccccccc aa ") == (5, 3)
    assert filter_audit.word_counts(b"") == filter_audit.word_counts(b"  \n") == (0, 0)


def test_packed_pieces_hold_every_id_once(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path(BYTE_VOCABULARY))
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4") for i, t in texts.items()}
    found = packing.pack_documents(docs, tokenizer_path(BYTE_VOCABULARY), 64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.length > 0 and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for places, total in [*[(p, len(ids[i])) for i, p in pieces.items()], *[(s, None) for s in sequences.values()]]:
        end = 0
        for start, length in sorted(places):
            assert start == end
            end += length
        assert end == total if total else end <= 64 and (end & (end - 1) == 0 or end >= 60)


def test_encoding_in_slices(monkeypatch, texts):
    encoder = packing.ByteEncoder(open(tokenizer_path(BYTE_VOCABULARY), encoding="utf-8").read())
    whole = [encoder.encode(t or "").tolist() for t in texts.values()]
    monkeypatch.setattr(packing, "SLICE", 20)
    assert [encoder.encode(t or "").tolist() for t in texts.values()] == whole


def test_every_length_is_cut_into_few_class_sizes():
    sizes = set(packing.class_sizes(1024))
    cuts = packing.piece_sizes(1024)
    assert all(sum(c) == n and set(c) <= sizes for n, c in enumerate(cuts)) and max(map(len, cuts)) <= 4


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_match_all_pairs(docs, texts):
    count: Counter[str] = Counter()
    for i, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate({c: c + 32 for c in range(65, 91)})
            drawn = zlib.crc32(f"{i}:{run}".encode())
            count[run[: drawn % len(run)] + run[drawn % len(run) + 1 :] if drawn % 7 == 0 else run] += 1
    n = {w: k for w, k in count.items() if len(w) >= 4 and k >= 3}
    expected, form = {}, {}
    for w in n:
        others = sorted((-n[v], v) for v in n if near(w, v))
        form[w] = others[0][1] if others and -others[0][0] >= 2 * n[w] else None
        expected[w] = [form[w], None, n[w], len(others), n[form[w]] if form[w] else None]
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        expected[w][1] = root
    found = spelling.spelling_variants(docs, misspelt=7, shortest=4).collect()
    assert {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in found} == expected
    assert any(form.values()) and len(found) == len(expected) > 50


@pytest.mark.parametrize("groups", [2, 4, 7])
def test_each_near_pair_meets_once_in_any_number_of_blocks(spark, monkeypatch, groups):
    rng = random.Random(groups)
    words = sorted({"".join(rng.choices("abcdeÿ", k=rng.randint(4, 7))) for _ in range(400)})
    monkeypatch.setattr(spelling, "letter_groups", lambda _: ("abcdeÿ", "".join(str(i % groups) for i in range(6)), groups))
    table = spark.createDataFrame([(w, 3 + i % 9) for i, w in enumerate(words)], "word string, n long")
    found = {r.word: r.n_near for r in spelling.near_words(table).collect()}
    assert found == {w: k for w in words if (k := sum(near(w, v) for v in words))}


def test_runs_over_slices_and_no_texts(spark, monkeypatch):
    text = "Ab abc—abcdefghij ÉA x1y ab"
    whole = spelling.text_runs(text)
    monkeypatch.setattr(spelling, "SLICE", 3)
    assert spelling.text_runs(text) == whole == Counter({"ab": 2, "abc": 1, "abcdefghij": 1, "Éa": 1, "x": 1, "y": 1})
    assert spelling.spelling_variants(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).count() == 0
