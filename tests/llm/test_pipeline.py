"""The corpus pipeline over small made-up tables with null, empty, repeated and planted texts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def tables(spark, scratch):
    """Made-up documents: 100 plain ones, then one of each case. The insults and addresses are made up too."""
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(500)]
    plain = [" ".join(draw.choices(words, k=60)) for _ in range(100)]
    near = plain[3].split()
    near[30] = "other"
    item = " ".join(draw.choices(words, k=30))
    cases = {
        200: plain[3],  # an exact copy
        201: " ".join(near),  # a near copy
        202: f"{plain[4][:150]} {item} {plain[5][:150]}",  # a benchmark item
        203: f"{plain[6][:200]} write to someone@example.org",
        204: "You are a worthless idiot and a pathetic loser. You idiot.",
        205: None,
        206: "",
        207: " ".join(draw.choices(words, k=20_000)),
    }
    texts = dict(enumerate(plain)) | cases
    rows = [(i, t, None if i % 3 else "en", "s", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, texts


def test_each_stage_removes_what_it_should(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, gone = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if name != "tokens":
            assert docs.columns == columns
        gone.append(before - {r.doc_id for r in docs.select("doc_id").collect()})
        if name == "personal data":
            redacted = {r.doc_id: r.text for r in docs.collect()}
            assert redacted[203] == texts[203].replace("someone@example.org", "[EMAIL]")
            assert all(t == texts[i] for i, t in redacted.items() if i != 203)
    assert gone == [{204}, {200, 201}, {202}, set(), set()]


def test_a_failed_run_goes_on_after_its_last_stage(spark, tables, monkeypatch):
    folder, _ = tables
    calls = []

    def stage(name, fails=False):
        def work(_, docs, __):
            calls.append(name)
            if fails and calls.count(name) == 1:
                raise OSError("made up for the test")
            return docs.where("doc_id > 0")

        return name, work

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b", True), stage("c")])
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, folder, f"{folder}/run")
    assert corpus_pipeline.run(spark, folder, f"{folder}/run").count() == 107
    assert calls == ["a", "b", "b", "c"]
