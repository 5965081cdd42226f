"""Session settings the jobs rely on: the shared work folder and shuffle sizing."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    On a local master with no setting, a fresh local folder is created and set,
    which is only meaningful when every task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_KEY, None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="fareline-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/fareline/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the shared folder for a job's output over ``source``: the same on
    every run, so that a run replaces what the one before stored."""
    digest = hashlib.sha256(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/fareline/{name}-{digest}"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give an input of few partitions at least the cluster's parallelism before
    iterative work (model fitting passes over it many times).

    A large input already has more partitions than cores and is returned
    unchanged, so no shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


GIB = 1 << 30


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Spark settings sized for a job reading ``input_bytes`` of Parquet on ``total_cores`` cores.

    * Scans: splits of 512 MiB of compressed Parquet (a few GiB decoded), so a
      100 TB input runs as about 200,000 tasks rather than 800,000.
    * Shuffles: the reports shuffle only partial aggregates, so their exchanges are
      tiny; the large exchanges are the range sort behind row positions and model
      rows spread for fitting. Their initial partition count allows about 1 GiB of
      input per partition (at least three waves of the cluster), and adaptive
      execution coalesces them toward 256 MiB and splits skewed ones.
    """
    shuffle = max(3 * total_cores, min(100_000, input_bytes // GIB))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(512 << 20),
        "spark.sql.shuffle.partitions": str(int(shuffle)),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "32",
    }
