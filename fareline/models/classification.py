"""Multinomial logistic classifier of the distance bucket.

Spark ML runs L-BFGS with one distributed gradient pass per iteration and
caches its instances when the input is not already persisted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from fareline.models.prepare import assemble_features
from fareline.schema import BUCKET_FEATURES


def fit_bucket_classifier(
    train: DataFrame,
    features: Sequence[str] = BUCKET_FEATURES,
    reg_param: float = 0.05,
    elastic_net: float = 0.0,
    max_iter: int = 30,
) -> LogisticRegressionModel:
    """Multinomial logistic regression with intercepts on indexed ``label``."""
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        family="multinomial",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
    )
    return lr.fit(assemble_features(train, features))


def predict_buckets(model: LogisticRegressionModel, df: DataFrame, features: Sequence[str] = BUCKET_FEATURES) -> DataFrame:
    """Append ``prediction``, the index of the most probable class."""
    return model.transform(assemble_features(df, features))
