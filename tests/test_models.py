"""Model frames, the ridge closed form, pipeline equivalence, metrics and tuning."""

from __future__ import annotations

import numpy as np
import pytest
from oracle import assert_matches
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F
from fareline.models import metrics, prepare, regression
from fareline.operators import sampling
from fareline.plans import queries
from fareline.schema import FARE_FEATURES


@pytest.mark.parametrize(
    "name",
    [
        "fare_model_frame",
        "bucket_model_frame",
        "fare_feature_vectors",
        "scaled_fare_features",
        "standardized_fare_features",
        "bucket_label_index",
        "bucket_class_distribution",
    ],
)
def test_model_inputs_match_sql(spark, sf01, name):
    assert_matches(getattr(queries, name)(spark, sf01), sf01, name, rel=1e-7)


def _closed_form(x: np.ndarray, y: np.ndarray, reg: float) -> tuple[float, np.ndarray]:
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    cov = xc.T @ xc / len(y)
    cxy = xc.T @ yc / len(y)
    b = np.linalg.solve(cov + (reg / y.std()) * np.diag(np.diag(cov)), cxy)
    return ym - b @ xm, b


def test_ridge_matches_closed_form(spark, sf01):
    rows = queries.fare_model_frame(spark, sf01)
    coef = {r.term: r.coefficient for r in queries.ridge_fare_coefficients(spark, sf01).collect()}
    pdf = rows.toPandas()
    intercept, b = _closed_form(pdf[list(FARE_FEATURES)].to_numpy(float), pdf["label"].to_numpy(float), 0.1)
    assert coef["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6)
    for name, value in zip(FARE_FEATURES, b):
        assert coef[name] == pytest.approx(value, rel=1e-5, abs=1e-7), name


def test_pipeline_predicts_like_plain_regression(spark, sf01):
    rows = queries.fare_model_frame(spark, sf01)
    train, test = rows.randomSplit([0.8, 0.2], 42)
    pipe = regression.fit_fare_pipeline(train).transform(test).select("trip_id", F.col("prediction").alias("p1"))
    plain = regression.predict(regression.fit_fare_regression(train), test).select("trip_id", F.col("prediction").alias("p2"))
    worst = pipe.join(plain, "trip_id").select(F.max(F.abs(F.col("p1") - F.col("p2")) / F.greatest(F.abs("p2"), F.lit(1.0)))).first()[0]
    assert worst < 1e-6


def test_classification_metrics_equal_spark_evaluator(spark, sf01):
    clean = queries.clean_trips(spark, sf01)
    label = F.when(F.col("trip_distance") < 2, 0.0).when(F.col("trip_distance") < 8, 1.0).otherwise(2.0)
    guess = F.when(F.col("fare_amount") < 12, 0.0).when(F.col("fare_amount") < 30, 1.0).otherwise(2.0)
    preds = clean.select(label.alias("label"), guess.alias("prediction"))
    ours = metrics.classification_metrics(preds).first()
    for ours_name, name in [
        ("accuracy", "accuracy"),
        ("f1", "f1"),
        ("weighted_precision", "weightedPrecision"),
        ("weighted_recall", "weightedRecall"),
    ]:
        theirs = MulticlassClassificationEvaluator(metricName=name).evaluate(preds)
        assert ours[ours_name] == pytest.approx(theirs, rel=1e-9), name
    assert ours.weighted_recall == pytest.approx(ours.accuracy)


def test_classifier_beats_majority_and_laws_hold(spark, sf01):
    preds = queries.bucket_classifier(spark, sf01).cache()
    n_rows = queries.bucket_model_frame(spark, sf01).count()
    n_test = preds.count()
    assert abs(n_test - 0.2 * n_rows) <= 5 * (0.16 * n_rows) ** 0.5 + 1
    cm = queries.bucket_confusion_matrix(spark, sf01).collect()
    assert sum(r["count"] for r in cm) == n_test
    m = metrics.classification_metrics(preds).first()
    largest = max(r["count"] for r in preds.groupBy("label").count().collect()) / n_test
    assert m.accuracy > largest
    diag = sum(r["count"] for r in cm if r.label == r.prediction) / n_test
    assert diag == pytest.approx(m.accuracy)
    preds.unpersist()


def test_label_index_most_frequent_first(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("c",), ("c",), (None,)], "trip_distance_bucket string")
    model = prepare.fit_label_index(df)
    assert list(model.labels) == ["a", "c", "b"]
    assert model.transform(df).count() == 5


def test_grid_search_marks_lowest_rmse(spark, sf01):
    grid = queries.fare_grid_search(spark, sf01).collect()
    assert len(grid) == 4 and sum(r.is_best for r in grid) == 1
    best = min(grid, key=lambda r: r.validation_rmse)
    assert best.is_best and all(r.validation_rmse > 0 for r in grid)
    assert [(r.reg_param, r.elastic_net_param) for r in grid] == [(0.01, 0.0), (0.01, 0.5), (0.1, 0.0), (0.1, 0.5)]


def test_baseline_models_laws(spark, sf01):
    row = queries.baseline_models(spark, sf01).first()
    assert 0 <= row.mae <= row.rmse and 0.7 < row.r2 <= 1
    assert row.weighted_recall == pytest.approx(row.accuracy)
    assert row.sample_fraction == 1.0 and row.sample_rows <= row.input_rows


def test_fare_predictions_equal_coefficients_applied_by_hand(spark, sf01):
    coef = {r.term: r.coefficient for r in queries.ridge_fare_coefficients(spark, sf01).collect()}
    rows = queries.fare_model_frame(spark, sf01).toPandas().set_index("trip_id")
    by_hand = coef["intercept"] + sum(coef[c] * rows[c].astype(float) for c in FARE_FEATURES)
    preds = queries.fare_predictions(spark, sf01).toPandas().set_index("trip_id")
    assert len(preds) == len(rows)
    assert np.allclose(preds.loc[rows.index, "prediction"], by_hand, rtol=1e-9, atol=1e-9)
    assert np.array_equal(preds.loc[rows.index, "label"], rows["label"])


def test_sampled_baseline_models_laws(spark, sf01):
    row = queries.sampled_baseline_models(spark, sf01).first()
    n = queries.bucket_class_distribution(spark, sf01).agg(F.sum("count")).first()[0]
    assert row.sample_fraction == 0.03
    assert abs(row.sample_rows - n * 0.03) <= 5 * (n * 0.03 * 0.97) ** 0.5 + 1
    assert 0 <= row.mae <= row.rmse
    for m in (row.accuracy, row.f1, row.weighted_precision, row.weighted_recall):
        assert 0 <= m <= 1
    assert row.weighted_recall == pytest.approx(row.accuracy)


def test_tuned_model_is_the_best_of_the_grid_on_any_layout(spark, sf001):
    grid = queries.fare_grid_search(spark, sf001).collect()
    best = next(r for r in grid if r.is_best)
    tuned = queries.tuned_fare_regression(spark, sf001).first()
    assert (tuned.best_reg_param, tuned.best_elastic_net_param) == (best.reg_param, best.elastic_net_param)
    train, _ = sampling.random_split(queries.fare_model_frame(spark, sf001).repartition(7, "trip_distance"), (0.8, 0.2), 42)
    again = regression.tune_fare_pipeline(train)
    assert again.validation_rmse == pytest.approx([r.validation_rmse for r in grid], rel=1e-6)
