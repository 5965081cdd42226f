"""Month-by-month backtest of the ridge fare model, fitted from sums that months add up.

A least-squares fit needs nothing of its rows but their count, sums and sums of products.
These are gathered per month in one scan; the sums of all earlier months then give each
month's model without reading a trip again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.schema import FARE_FEATURES

MONTH = "pickup_month"


def monthly_moments(rows: DataFrame, columns: Sequence[str], month: str = MONTH) -> dict[int, dict[str, np.ndarray | float]]:
    """Per month: row count ``n``, ``sums``, ``products`` (a matrix), ``low`` and ``high`` of the columns."""
    value = {c: F.col(c).cast("double") for c in columns}
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = [F.sum(value[c]) for c in columns]
    ends = [f(value[c]) for f in (F.min, F.max) for c in columns]
    products = [F.sum(value[columns[i]] * value[columns[j]]) for i, j in pairs]
    aggregates = [e.alias(f"_{k}") for k, e in enumerate([F.count(F.lit(1)).cast("double"), *sums, *ends, *products])]
    out = {}
    width = len(columns)
    for row in rows.groupBy(F.col(month).alias("_month")).agg(*aggregates).collect():
        numbers = np.array(row[1:], dtype=np.float64)
        matrix = np.zeros((width, width))
        for (i, j), total in zip(pairs, numbers[1 + 3 * width :], strict=True):
            matrix[i, j] = matrix[j, i] = total
        low, high = numbers[1 + width : 1 + 2 * width], numbers[1 + 2 * width : 1 + 3 * width]
        out[row["_month"]] = {"n": numbers[0], "sums": numbers[1 : 1 + width], "products": matrix, "low": low, "high": high}
    return out


def add_moments(a: dict, b: dict) -> dict:
    """The moments of two sets of rows together."""
    joined = {k: a[k] + b[k] for k in ("n", "sums", "products")}
    return joined | {"low": np.minimum(a["low"], b["low"]), "high": np.maximum(a["high"], b["high"])}


def ridge_from_moments(moments: dict, reg_param: float = 0.1) -> tuple[float, np.ndarray]:
    """Intercept and coefficients of the ridge regression of the last column on the others.

    The penalty is on standardized coefficients and scaled by the label's deviation, as in
    Spark ML's ``LinearRegression``. A feature with one value in all rows gets 0.
    """
    n, mean = moments["n"], moments["sums"] / moments["n"]
    spread = moments["products"] / n - np.outer(mean, mean)
    varies = moments["high"] > moments["low"]
    deviation = np.sqrt(np.maximum(np.diag(spread), 0.0))
    used = np.flatnonzero(varies[:-1] & (deviation[:-1] > 0))
    coefficients = np.zeros(len(mean) - 1)
    if varies[-1] and deviation[-1] > 0 and len(used):
        scale, label = deviation[used], deviation[-1]
        inner = spread[np.ix_(used, used)] / np.outer(scale, scale) + np.eye(len(used)) * (reg_param / label)
        coefficients[used] = np.linalg.solve(inner, spread[used, -1] / (scale * label)) * label / scale
    return float(mean[-1] - coefficients @ mean[:-1]), coefficients


def backtest_by_month(rows: DataFrame, features: Sequence[str] = FARE_FEATURES, label: str = "label", reg_param: float = 0.1) -> DataFrame:
    """Score each month with the model of all rows of lower months.

    One row per month that has an earlier one: pickup_month, train_rows, test_rows, rmse,
    mae and r2 (null if the month has one label only). Two scans in all: one for the
    moments of every month, one for the errors. At most twelve models are broadcast.
    """
    months = monthly_moments(rows, [*features, label])
    models, known = [], None
    for month in sorted(months):
        if known is not None:
            intercept, coefficients = ridge_from_moments(known, reg_param)
            models.append((month, int(known["n"]), intercept, [float(c) for c in coefficients]))
        known = months[month] if known is None else add_moments(known, months[month])
    fitted = rows.sparkSession.createDataFrame(models, f"{MONTH} int, train_rows bigint, intercept double, coefficients array<double>")
    predicted = F.col("intercept")
    for i, name in enumerate(features):
        predicted = predicted + F.col("coefficients")[i] * F.col(name)
    error = (F.col(label) - predicted).alias("error")
    scored = rows.join(F.broadcast(fitted), MONTH).select(MONTH, "train_rows", label, error)
    spread = F.when(F.max(label) > F.min(label), F.var_pop(label))
    return (
        scored.groupBy(MONTH, "train_rows")
        .agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
            F.avg(F.abs("error")).alias("mae"),
            (1 - F.try_divide(F.avg(F.col("error") * F.col("error")), spread)).alias("r2"),
        )
        .orderBy(MONTH)
    )
