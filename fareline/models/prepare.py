"""Model inputs: projected frames, feature vectors, scaling and label indexes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.schema import BUCKET_FEATURES, BUCKET_TARGET, FARE_FEATURES, FARE_TARGET, TRIP_ID


def model_frame(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    label: str | None = "label",
    keep: Sequence[str] = (TRIP_ID,),
) -> DataFrame:
    """Project ``keep``, the features and the target (renamed ``label``), dropping rows
    with a null or NaN in any feature or the target."""
    leading = [c for c in keep if c in df.columns]
    target_col = F.col(target).alias(label) if label else F.col(target)
    out = df.select(*leading, *features, target_col)
    return out.dropna(how="any", subset=[*features, label or target])


def fare_model_frame(clean: DataFrame) -> DataFrame:
    """trip_id, the nine fare inputs and ``label`` = fare_amount."""
    return model_frame(clean, FARE_FEATURES, FARE_TARGET)


def bucket_model_frame(clean: DataFrame) -> DataFrame:
    """trip_id, the ten classifier inputs and the distance bucket as class."""
    return model_frame(clean, BUCKET_FEATURES, BUCKET_TARGET, label=None)


def both_models_frame(clean: DataFrame) -> DataFrame:
    """Clean rows usable by both the fare and the bucket model (no null or NaN in any input)."""
    cols = list(dict.fromkeys([*FARE_FEATURES, *BUCKET_FEATURES, FARE_TARGET, BUCKET_TARGET]))
    return clean.select(TRIP_ID, *cols).dropna(how="any", subset=cols)


def flag_model_rows(
    clean: DataFrame, columns: Sequence[str], fraction: float = 1.0, seed: int = 42, flag: str = "_model"
) -> DataFrame:
    """Clean rows projected to trip_id and ``columns`` with a boolean ``flag``: true for
    rows with no null or NaN in ``columns`` that a Bernoulli sample of ``fraction``
    keeps. Persisting this frame lets one aggregate count both the clean rows and
    the model rows."""
    from fareline.operators.cleaning import completeness_condition
    from fareline.operators.sampling import sample_condition

    projected = clean.select(TRIP_ID, *columns)
    usable = completeness_condition(projected, columns)
    return projected.withColumn(flag, usable & sample_condition(fraction, seed))


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Pack numeric columns into one vector, in the given order."""
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)


def features_as_array(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace a vector column by an ``array<double>`` of the same values."""
    return df.withColumn(column, vector_to_array(F.col(column), "float64"))


def scale_features(df: DataFrame, input_col: str = "features", output_col: str = "scaled_features") -> DataFrame:
    """Divide each vector element by its sample standard deviation, without centring
    (a zero deviation gives 0)."""
    scaler = StandardScaler(inputCol=input_col, outputCol=output_col, withMean=False, withStd=True)
    return scaler.fit(df).transform(df)


def standardize(
    df: DataFrame, stats: Mapping[str, tuple[float, float]], features: Sequence[str], label: str = "label"
) -> DataFrame:
    """Z-score features (as one ``standardized`` array) and the label with given (mean, std)."""
    z = [(F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in features]
    return df.withColumns(
        {
            "standardized": F.array(*[e.cast("double") for e in z]),
            "standardized_label": (F.col(label) - F.lit(stats[label][0])) / F.lit(stats[label][1]),
        }
    )


def unstandardize(column: str, stats: Mapping[str, tuple[float, float]], label: str = "label"):
    """Map a standardized prediction back to label units."""
    mean, std = stats[label]
    return F.col(column) * F.lit(std) + F.lit(mean)


def fit_label_index(df: DataFrame, column: str = BUCKET_TARGET, output: str = "label") -> StringIndexerModel:
    """Number classes by frequency, most frequent 0, ties alphabetical; null and
    unseen classes are skipped when the index is applied."""
    indexer = StringIndexer(
        inputCol=column, outputCol=output, handleInvalid="skip", stringOrderType="frequencyDesc"
    )
    return indexer.fit(df)


def label_index_table(model: StringIndexerModel, counts: DataFrame, column: str = BUCKET_TARGET) -> DataFrame:
    """Class, its index and its count. The index table has one entry per class."""
    spark = counts.sparkSession
    labels = list(model.labels)
    index = spark.createDataFrame(
        [(name, float(i)) for i, name in enumerate(labels)], f"{column} string, label_index double"
    )
    return index.join(counts, column, "inner").select(column, "label_index", "count").orderBy("label_index")
