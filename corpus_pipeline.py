"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. :func:`run` stores the
result of every stage in the shared folder and reads it back, so a lost executor costs that
stage's work at most, and a failed run can go on after its last complete stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import session
from fareline.llm import decontamination, near_duplicates, personal_data, pieces, queries, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a model fitted to the labelled ones does not call toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.fit_toxicity(queries.labelled_texts(docs, labels, "toxic", queries.in_fold(5, 0)))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    kept = near_duplicates.near_duplicates(docs, width=5, percent=80).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; every document stays."""
    clean = personal_data.redact(personal_data.find_personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document and the text that they decode to."""
    return pieces.encode_texts(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents table and return the last stage's result.

    Every stage is stored under ``folder``, by default a new one in the shared folder. Given
    the folder of a run that failed, the stages that it completed are read, not repeated.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = folder or session.run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        if not _stored(spark, path):
            stage(spark, docs, data_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _stored(spark: SparkSession, path: str) -> bool:
    """Whether a stage's result is complete: files appear under their names only at its end."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True
