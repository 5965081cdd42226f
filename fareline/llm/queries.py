"""Corpus queries over a data folder: each takes ``(spark, data_dir)`` and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import (
    decontamination,
    filter_audit,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    pieces,
    quality_model,
    quality_rules,
    repeated_passages,
    shards,
    spelling,
    toxicity,
)

TOKENIZER = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file, by default the SentencePiece model, in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(modulus: int, remainder: int) -> Column:
    """Whether a document is held out of training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, max_rows: int = 20_000) -> DataFrame:
    """``text`` and ``label`` of about ``max_rows`` labelled documents outside the held-out fold.

    They are drawn by a hash of ``doc_id`` from the labels alone, so only their ids meet the
    documents and no text is shuffled. A repeated id counts once, with its highest label.
    """
    chosen = labels.where(~held_out).groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")).dropna()
    share = min(1.0, max_rows / max(1, chosen.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("labelled sample")), F.lit(1_000_000)) < int(share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(chosen.where(drawn)), "doc_id").select("text", "label")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fifth."""
    docs, held_out = _table(spark, data_dir, "documents"), in_fold(5, 0)
    model = toxicity.fit_toxicity(labelled_texts(docs, _table(spark, data_dir, "labels"), "toxic", held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    return repeated_passages.remove_repeats(_table(spark, data_dir, "documents"), 400).drop("kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into eight shards of nearly equal bytes."""
    dealt = shards.assign_shards(_table(spark, data_dir, "documents").select("doc_id", "text"), 8)
    return dealt.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), width=2, percent=80)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return pieces.token_digests(_table(spark, data_dir, "documents"), tokenizer_path())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    found = personal_data.span_lists(personal_data.find_personal_data(_table(spark, data_dir, "documents")))
    return found.withColumn("base_sha256", F.sha2(F.col("base_spans").cast("binary"), 256)).drop("base_spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that has not seen the held-out quarter."""
    docs, held_out = _table(spark, data_dir, "documents"), in_fold(4, 2)
    model = quality_model.fit_quality(labelled_texts(docs, _table(spark, data_dir, "labels"), "quality", held_out))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and whether the rules keep it."""
    return quality_rules.apply_rules(_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove at each step of every order, per source."""
    return filter_audit.audit_filters(filter_audit.failure_cells(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path(BYTE_VOCABULARY))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents with their near words, usual form and root."""
    return spelling.spelling_variants(_table(spark, data_dir, "documents"))
