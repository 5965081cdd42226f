"""Ridge fare regression: plain, as a scaled pipeline, and tuned on a validation split.

Spark ML's ``LinearRegression`` with no L1 term solves the normal equations
from one distributed pass of feature moments (``treeAggregate``), so fitting
cost is one scan regardless of data size; with an L1 term it runs OWL-QN, one
pass per iteration. Its penalty applies to coefficients in standardized units,
so the explicit scaler of the pipeline does not change the fitted function.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import (
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from fareline.models.metrics import regression_metrics
from fareline.models.prepare import assemble_features
from fareline.operators.sampling import VALIDATION_STREAM, uniform_from_key
from fareline.schema import FARE_FEATURES, TRIP_ID

DEFAULT_GRID = {"regParam": (0.01, 0.1), "elasticNetParam": (0.0, 0.5)}


def fit_fare_regression(
    train: DataFrame,
    features: Sequence[str] = FARE_FEATURES,
    reg_param: float = 0.1,
    elastic_net: float = 0.0,
    max_iter: int = 25,
) -> LinearRegressionModel:
    """Least squares with intercept and an L2 penalty on standardized coefficients."""
    lr = LinearRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
    )
    return lr.fit(assemble_features(train, features))


def fit_fare_trees(
    train: DataFrame, features: Sequence[str] = FARE_FEATURES, trees: int = 20, depth: int = 8, seed: int = 42
) -> RandomForestRegressionModel:
    """A random forest of regression trees; each level of all trees is one pass over the rows."""
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    return forest.fit(assemble_features(train, features))


def predict(model, df: DataFrame, features: Sequence[str] = FARE_FEATURES) -> DataFrame:
    """Append ``prediction`` using a fitted model (assembling features when needed)."""
    if isinstance(model, PipelineModel):
        return model.transform(df)
    return model.transform(assemble_features(df, features))


def coefficient_table(spark: SparkSession, model: LinearRegressionModel, features: Sequence[str]) -> DataFrame:
    """Intercept and coefficients as rows: term, position, coefficient (10 rows for 9 features)."""
    rows = [("intercept", 0, float(model.intercept))] + [
        (name, i + 1, float(c)) for i, (name, c) in enumerate(zip(features, model.coefficients.toArray()))
    ]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def fare_pipeline(
    features: Sequence[str] = FARE_FEATURES, reg_param: float = 0.1, elastic_net: float = 0.0, max_iter: int = 25
) -> Pipeline:
    """Assemble, divide by sample deviation (no centring), then ridge regression, as one estimator."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            StandardScaler(inputCol="features", outputCol="scaled_features", withMean=False, withStd=True),
            LinearRegression(
                featuresCol="scaled_features",
                labelCol="label",
                maxIter=max_iter,
                regParam=reg_param,
                elasticNetParam=elastic_net,
            ),
        ]
    )


def fit_fare_pipeline(train: DataFrame, features: Sequence[str] = FARE_FEATURES, **params) -> PipelineModel:
    return fare_pipeline(features, **params).fit(train)


@dataclass(frozen=True)
class TunedFareModel:
    """Validation error of each grid point, and the winner refitted on all training rows."""

    grid: list[dict[str, float]]
    validation_rmse: list[float]
    model: PipelineModel

    @property
    def best(self) -> int:
        return min(range(len(self.grid)), key=lambda i: (self.validation_rmse[i], i))


def tune_fare_pipeline(
    train: DataFrame,
    features: Sequence[str] = FARE_FEATURES,
    grid: dict[str, Sequence[float]] = DEFAULT_GRID,
    max_iter: int = 20,
    train_ratio: float = 0.8,
    seed: int = 42,
) -> TunedFareModel:
    """Choose regParam x elasticNetParam by validation RMSE; the winner is refitted on all of ``train``.

    Validation rows are drawn by a seeded hash of ``trip_id``, apart from the hashes of
    samples and splits, so the choice is the same on any layout of the rows. The grid is
    ordered with regParam varying slowest; ties go to the earlier point. Grid points are
    fitted concurrently.
    """
    drawn = uniform_from_key([TRIP_ID], seed, VALIDATION_STREAM)
    fitting, validation = train.where(drawn < train_ratio), train.where(drawn >= train_ratio)
    points = [dict(zip(grid, values, strict=True)) for values in product(*grid.values())]

    def pipeline(point: dict[str, float]) -> Pipeline:
        return fare_pipeline(features, point["regParam"], point["elasticNetParam"], max_iter)

    def error(point: dict[str, float]) -> float:
        scored = pipeline(point).fit(fitting).transform(validation)
        return float(regression_metrics(scored).first()["rmse"])

    with ThreadPoolExecutor(max_workers=len(points)) as pool:
        errors = list(pool.map(error, points))
    best = min(range(len(points)), key=lambda i: (errors[i], i))
    return TunedFareModel(points, errors, pipeline(points[best]).fit(train))


def tuning_report(spark: SparkSession, tuned: TunedFareModel) -> DataFrame:
    """One row per grid point: reg_param, elastic_net_param, validation_rmse, is_best."""
    rows = [
        (float(point["regParam"]), float(point["elasticNetParam"]), rmse, i == tuned.best)
        for i, (point, rmse) in enumerate(zip(tuned.grid, tuned.validation_rmse, strict=True))
    ]
    return spark.createDataFrame(
        rows, "reg_param double, elastic_net_param double, validation_rmse double, is_best boolean"
    )
