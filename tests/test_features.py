"""Boundary cases of the feature expressions and the validity rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from fareline.operators import cleaning
from fareline.schema import DEFAULT_RULES


def one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


BASE = {
    "trip_duration_minutes": 20.0,
    "trip_distance": 5.0,
    "passenger_count": 1,
    "fare_amount": 20.0,
    "total_amount": 25.0,
    "average_speed_mph": 15.0,
    "fare_per_mile": 4.0,
}

CASES = [
    ("trip_duration_minutes", 180.0, True), ("trip_duration_minutes", 0.0, False),
    ("trip_duration_minutes", -1.0, False), ("trip_duration_minutes", 180.01, False),
    ("trip_distance", 100.0, True), ("trip_distance", 0.0, False), ("trip_distance", 100.01, False),
    ("passenger_count", 1, True), ("passenger_count", 6, True), ("passenger_count", 0, False),
    ("passenger_count", 7, False), ("fare_amount", 500.0, True), ("fare_amount", 0.0, False),
    ("fare_amount", -3.0, False), ("fare_amount", 500.01, False), ("fare_amount", float("nan"), False),
    ("total_amount", 1000.0, True), ("total_amount", 0.0, False), ("total_amount", 1000.01, False),
    ("average_speed_mph", 1.0, True), ("average_speed_mph", 100.0, True), ("average_speed_mph", 0.99, False),
    ("average_speed_mph", 100.01, False), ("fare_per_mile", 1.0, True), ("fare_per_mile", 100.0, True),
    ("fare_per_mile", 0.99, False), ("fare_per_mile", 100.01, False), ("fare_per_mile", None, False),
]


@pytest.mark.parametrize("column,value,kept", CASES)
def test_validity_rules_one_column_at_a_time(spark, column, value, kept):
    row = dict(BASE, **{column: value})
    schema = ", ".join(f"{c} {'bigint' if c == 'passenger_count' else 'double'}" for c in BASE)
    df = spark.createDataFrame([tuple(row[c] for c in BASE)], schema)
    assert cleaning.filter_valid(df, DEFAULT_RULES).count() == (1 if kept else 0)
