"""A stored log of what each trigger of a stream adds, merged as it grows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def committed_triggers(spark: SparkSession, checkpoint: str) -> int:
    """How many triggers of the query with this checkpoint are complete.

    Spark names one small file per completed trigger after its number and keeps the newest ones.
    """
    try:
        newest = spark.read.text(f"{checkpoint}/commits").agg(F.max(F.col("_metadata.file_name").cast("bigint"))).first()[0]
    except AnalysisException as exc:
        if (exc.getCondition() or "") != "PATH_NOT_FOUND":
            raise
        return 0
    return 0 if newest is None else newest + 1


@dataclass(frozen=True)
class TriggerLog:
    """Rows that triggers add to a result, such as partial sums, under ``root``.

    ``combine`` merges rows of several triggers; it must give the same whatever is merged
    first. Trigger ``n`` writes a folder of its own and replaces it if it is repeated after a
    failure. Every ``fan_in`` folders are merged into one, and so on upwards, so a read opens
    a few folders however long the stream has run, and each row is rewritten a few times.
    """

    root: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    def _path(self, first: int, count: int) -> str:
        return f"{self.root}/first={first}/count={count}"

    def _load(self, spark: SparkSession, blocks: list[tuple[int, int]]) -> DataFrame:
        if not blocks:
            return self.combine(spark.createDataFrame([], self.schema))
        return self.combine(spark.read.schema(self.schema).parquet(*[self._path(*b) for b in blocks]))

    def add(self, rows: DataFrame, trigger: int) -> None:
        """Store what a trigger adds, then merge the folders that it completes."""
        self.combine(rows).write.mode("overwrite").parquet(self._path(trigger, 1))
        size = self.fan_in
        while (trigger + 1) % size == 0:
            first, part = trigger + 1 - size, size // self.fan_in
            merged = self._load(rows.sparkSession, [(s, part) for s in range(first, trigger + 1, part)])
            merged.write.mode("overwrite").parquet(self._path(first, size))
            size *= self.fan_in

    def blocks(self, triggers: int) -> list[tuple[int, int]]:
        """The folders, as first trigger and number of triggers, that hold the first ``triggers`` ones."""
        out, first = [], 0
        while first < triggers:
            size = 1
            while first % (size * self.fan_in) == 0 and first + size * self.fan_in <= triggers:
                size *= self.fan_in
            out.append((first, size))
            first += size
        return out

    def read(self, spark: SparkSession, triggers: int) -> DataFrame:
        """The merged rows of the first ``triggers`` triggers."""
        return self._load(spark, self.blocks(triggers))
