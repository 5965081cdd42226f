"""Model quality measures, each computed in one aggregate over predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(
    predictions: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """One row, or one per group of ``by``: ``row_count``, ``rmse``, ``mae`` and ``r2`` = 1 - SSE / SST (null when SST is 0).

    Equal to Spark's ``RegressionEvaluator`` but in a single pass.
    """
    err = F.col(label) - F.col(prediction)
    one = predictions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    return one.select(
        *by,
        "row_count",
        F.sqrt("_mse").alias("rmse"),
        "mae",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(F.col("_sst") > 0, F.col("_sst")))).alias("r2"),
    )


def classification_metrics(
    predictions: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """One row: ``row_count``, ``accuracy`` and support-weighted ``f1``,
    ``weighted_precision`` and ``weighted_recall``.

    Works from the confusion counts (at most classes squared rows), so only one
    pass touches the predictions. Equal to ``MulticlassClassificationEvaluator``.
    """
    cells = predictions.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return metrics_from_confusion(cells)


def metrics_from_confusion(cells: DataFrame) -> DataFrame:
    """Metrics from confusion cells with columns ``l``, ``p``, ``n``.

    Every cell counts once for its true class and once for its predicted class, so one
    grouped pass over the cells gives all per-class sums.
    """
    true = F.struct(F.col("l").alias("k"), F.col("n").alias("s"), F.lit(0).cast("long").alias("pn"), F.when(F.col("l") == F.col("p"), F.col("n")).otherwise(0).alias("t"))
    predicted = F.struct(F.col("p").alias("k"), F.lit(0).cast("long").alias("s"), F.col("n").alias("pn"), F.lit(0).cast("long").alias("t"))
    sums = cells.select(F.inline(F.array(true, predicted))).groupBy("k")
    per_class = (
        sums.agg(F.sum("s").alias("s"), F.sum("pn").alias("pn"), F.sum("t").alias("t"))
        .where("s > 0")
        .withColumn("precision", F.when(F.col("pn") > 0, F.col("t") / F.col("pn")).otherwise(F.lit(0.0)))
        .withColumn("recall", F.col("t") / F.col("s"))
        .withColumn(
            "f1",
            F.when(
                (F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
            ).otherwise(F.lit(0.0)),
        )
    )
    total = F.sum("s")
    return per_class.agg(
        total.alias("row_count"),
        (F.sum("t") / total).alias("accuracy"),
        (F.sum(F.col("f1") * F.col("s")) / total).alias("f1"),
        (F.sum(F.col("precision") * F.col("s")) / total).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("s")) / total).alias("weighted_recall"),
    )
