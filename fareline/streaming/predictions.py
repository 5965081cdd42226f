"""Fare predictions for streamed trip events by a stored model."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.features import estimated_duration
from fareline.schema import FARE_FEATURES
from fareline.streaming.trips import sink_stream


def predict_event_fares(events: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """event_id, micro_batch_id and ``prediction`` of every delivered row.

    The features are taken as delivered. Events lack the trip's duration, so its estimate
    stands in. The prediction is a plain sum inside the scan's generated code, and null if
    any feature is.
    """
    known = events.withColumn("trip_duration_minutes", estimated_duration("trip_distance", "pickup_hour"))
    terms = [F.lit(float(c)) * F.col(name) for name, c in zip(FARE_FEATURES, model.coefficients, strict=True)]
    return known.select("event_id", "micro_batch_id", reduce(lambda a, b: a + b, terms, F.lit(float(model.intercept))).alias("prediction"))


def run_fare_predictions(events: DataFrame, model_path: str, out_dir: str) -> None:
    """Predict the fares of the available events of a stream with the model stored at ``model_path``.

    Predictions are added to ``out_dir/predictions`` exactly once, also when the job is stopped
    and called again with the same folder.
    """
    model = LinearRegressionModel.load(model_path)
    sink_stream(predict_event_fares(events, model), f"{out_dir}/predictions", f"{out_dir}/checkpoint")
