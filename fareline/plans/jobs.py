"""End-to-end jobs composed from the operators.

Each job takes DataFrames and an output folder, stores its side outputs there,
and returns its results as DataFrames. Inputs used by several actions are
persisted for the duration of the job and released at its end.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions import features as fx
from fareline.models import backtest, classification, metrics, network, prepare, regression
from fareline.operators import cleaning, demand, quality, reports, sampling, screening, sketches
from fareline.schema import (
    BUCKET_FEATURES,
    BUCKET_TARGET,
    DEFAULT_RULES,
    FARE_FEATURES,
    FARE_TARGET,
    RANGE_COLUMNS,
    REQUIRED_COLUMNS,
    TRIP_ID,
    Bound,
)
from fareline.session import shared_dir, spread
from fareline.sources import sinks
from fareline.sources.trips import read_clean


@dataclass
class JobResult:
    """The main result of a job, its named side outputs, where they are stored, and
    any fitted model (reusable on new rows)."""

    result: DataFrame
    outputs: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)
    model: object | None = None


def _one_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(values.values())], schema)


# -- batch processing ---------------------------------------------------------

RETENTION_SCHEMA = "raw_rows bigint, clean_rows bigint, rows_removed bigint, retention_rate double"


def run_processing(
    raw: DataFrame, out_dir: str, rules: Mapping[str, Bound] = DEFAULT_RULES, weekday_base: str = "sunday1"
) -> JobResult:
    """Check, profile, clean, store and report raw trips.

    * fails naming every missing source column before any work;
    * null counts, value ranges and retention are observed while the clean
      table is written, so the raw data is scanned once;
    * the clean table is stored by pickup month, replacing earlier output;
    * the five reports come from one scan of the stored table and are written
      as one headed CSV file each.
    """
    spark = raw.sparkSession
    cleaning.select_trip_columns(raw)
    profile = Observation("raw_profile")
    observed = raw.observe(
        profile,
        *quality.null_count_columns(REQUIRED_COLUMNS, prefix="null_"),
        *quality.range_columns(RANGE_COLUMNS),
        *quality.retention_columns(raw, rules),
    )
    clean = cleaning.clean_trips(observed, rules, weekday_base)
    clean_path = f"{out_dir}/clean_trips"
    sinks.write_partitioned(clean, clean_path, "pickup_month")
    stats = profile.get
    retention = {k: stats[k] for k in ("raw_rows", "clean_rows", "rows_removed", "retention_rate")}
    retention_df = _one_row(spark, retention, RETENTION_SCHEMA)

    profile_df = _one_row(
        spark,
        {k: stats[k] for k in stats},
        ", ".join(
            [f"null_{c} bigint" for c in REQUIRED_COLUMNS]
            + [f"{p}_{c} {'bigint' if c == 'passenger_count' else 'double'}" for c in RANGE_COLUMNS for p in ("min", "max")]
            + [RETENTION_SCHEMA]
        ),
    )
    sinks.write_metrics(profile_df, f"{out_dir}/raw_profile")

    stored = spark.read.schema(clean.schema).parquet(clean_path)
    groups = reports.report_groups(stored).persist(StorageLevel.MEMORY_AND_DISK)
    bundle = reports.reports_from_groups(groups)
    paths = {"clean_trips": clean_path, "raw_profile": f"{out_dir}/raw_profile"}
    report_paths = {name: f"{out_dir}/reports/{name}" for name in bundle}
    paths.update(report_paths)
    try:
        # The first report fills the small persisted groups; the rest are
        # independent one-task writes, submitted together.
        first, *rest = bundle
        sinks.write_report_csv(bundle[first], report_paths[first])
        with ThreadPoolExecutor(max_workers=len(rest) or 1) as pool:
            list(pool.map(lambda n: sinks.write_report_csv(bundle[n], report_paths[n]), rest))
    finally:
        groups.unpersist()
    return JobResult(retention_df, {"raw_profile": profile_df, **bundle}, paths)


def materialize_clean(
    raw: DataFrame, path: str, rules: Mapping[str, Bound] = DEFAULT_RULES, weekday_base: str = "monday0"
) -> DataFrame:
    """Store the clean table unpartitioned with Snappy compression (Monday = 0 weekdays
    by default), replacing old output, and return raw and kept rows per input file.

    With no kept rows an empty table with the full schema is still written.
    """
    clean = cleaning.clean_trips(raw, rules, weekday_base)
    sinks.write_table(clean, path, "snappy")
    return quality.retention_by_file(raw, rules)


def run_screening(raw: DataFrame, out_dir: str, rules: Mapping[str, Bound] = DEFAULT_RULES) -> JobResult:
    """Divide raw trips into accepted and quarantined ones and store both.

    Repeats are found once, by way of stored fingerprints, and stored as pairs of trip ids, so
    that each of the two tables needs only those ids. ``accepted`` has the columns of the clean table, ``quarantined``
    the raw columns with the reasons and the original of a repeat. Every raw trip is in
    exactly one of them.
    """
    spark = raw.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("repeats", "quarantined", "accepted")}
    fingerprints = f"{out_dir}/fingerprints"
    sinks.write_table(screening.shared_fingerprints(raw), fingerprints)
    sinks.write_table(screening.repeated_trips(raw, shared=spark.read.parquet(fingerprints)), paths["repeats"])
    repeats = spark.read.parquet(paths["repeats"])
    sinks.write_table(screening.screen_trips(raw, repeats, rules), paths["quarantined"])
    sinks.write_table(cleaning.clean_trips(raw, rules).join(repeats, TRIP_ID, "left_anti"), paths["accepted"])
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    return JobResult(tables["quarantined"].select(TRIP_ID, "reasons", screening.ORIGINAL), tables, paths)


def refresh_clean(raw: DataFrame, path: str, rules: Mapping[str, Bound] = DEFAULT_RULES) -> list[int]:
    """Bring newly received raw trips into the clean table stored by month at ``path``.

    A stored trip with the same trip_id is replaced, also if its month has changed. Only months
    in which something changes are rewritten; they are returned. Delivering the same trips
    again therefore writes nothing.
    """
    spark = raw.sparkSession
    shared_dir(spark)
    clean = cleaning.clean_trips(raw, rules)
    try:
        stored = read_clean(spark, path)
    except FileNotFoundError:
        sinks.write_partitioned(clean, path)
        return [r[0] for r in read_clean(spark, path, ["pickup_month"]).distinct().orderBy("pickup_month").collect()]
    old, new = stored.alias("old"), clean.alias("new")
    same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in clean.columns])
    changed = new.join(old, same, "left_anti").checkpoint()
    replaced = stored.join(changed.select(TRIP_ID), TRIP_ID, "left_semi").select("pickup_month")
    months = sorted(r[0] for r in changed.select("pickup_month").union(replaced).distinct().collect())
    if not months:
        return months
    kept = stored.where(F.col("pickup_month").isin(months)).join(changed.select(TRIP_ID), TRIP_ID, "left_anti")
    table = kept.unionByName(changed).checkpoint()
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pickup_month").parquet(path)
    left = {r[0] for r in table.select("pickup_month").distinct().collect()}
    for month in set(months) - left:
        table.where("false").drop("pickup_month").write.mode("overwrite").parquet(f"{path}/pickup_month={month}")
    return months


# -- demand and periods -------------------------------------------------------


def run_demand_forecast(clean: DataFrame, zones: DataFrame, out_dir: str, start: datetime = datetime(2025, 12, 1)) -> JobResult:
    """Forecast hourly demand per zone for the week from ``start``.

    Trips are read once, for the stored ``hourly_demand``. The errors of the forecast and of
    last week's demand are stored as a metrics record.
    """
    spark = clean.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("hourly_demand", "forecast", "metrics")}
    sinks.write_table(demand.hourly_demand(clean), paths["hourly_demand"])
    sinks.write_table(demand.forecast_demand(spark.read.parquet(paths["hourly_demand"]), zones, start), paths["forecast"])
    forecast = spark.read.parquet(paths["forecast"])
    misses = {name: F.sqrt(F.avg(F.pow(F.col("trip_count") - F.col(name), 2))) for name in ("forecast", "last_week_count")}
    record = forecast.agg(
        F.min("pickup_time").alias("start"),
        F.count(F.lit(1)).alias("zone_hours"),
        misses["forecast"].alias("forecast_rmse"),
        misses["last_week_count"].alias("last_week_rmse"),
    )
    sinks.write_metrics(record, paths["metrics"])
    return JobResult(forecast, {"hourly_demand": spark.read.parquet(paths["hourly_demand"])}, paths)


def run_trip_sketches(clean: DataFrame, out_dir: str, days: int = 28) -> JobResult:
    """Store one summary per pickup date and report trailing periods from the stored summaries alone."""
    path = f"{out_dir}/daily_summaries"
    sinks.write_table(sketches.daily_summaries(clean), path)
    summaries = clean.sparkSession.read.parquet(path)
    return JobResult(sketches.trailing_periods(summaries, days), {"daily_summaries": summaries}, {"daily_summaries": path})


# -- models -------------------------------------------------------------------


def run_monthly_backtest(clean: DataFrame, out_dir: str) -> JobResult:
    """Score each month's trips with the ridge fare model of all earlier months; stored as JSON."""
    scores = backtest.backtest_by_month(prepare.fare_model_frame(clean))
    path = f"{out_dir}/metrics"
    sinks.write_metrics(scores, path)
    return JobResult(sinks.read_metrics(clean.sparkSession, path, scores.schema), paths={"metrics": path})


BASELINE_SCHEMA = (
    "input_rows bigint, sample_fraction double, sample_rows bigint, rmse double, mae double, r2 double, "
    "accuracy double, f1 double, weighted_precision double, weighted_recall double"
)


def _model_rows(clean: DataFrame, columns, fraction: float, seed: int) -> tuple[DataFrame, int, int]:
    """Persist the rows that models use; count clean and model rows in one pass before."""
    flagged = prepare.flag_model_rows(clean, columns, fraction, seed)
    counts = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_model")).alias("m")).first()
    rows = spread(flagged.filter(F.col("_model")).drop("_model")).persist(StorageLevel.MEMORY_AND_DISK)
    return rows, counts["n"], counts["m"]


def run_baseline_models(
    clean: DataFrame, out_dir: str, fraction: float = 0.03, seed: int = 42
) -> JobResult:
    """Ridge fare regression and multinomial bucket classifier on a seeded sample of
    the model rows; one metrics record, the class distribution and the confusion
    matrix of the held-out predictions."""
    spark = clean.sparkSession
    columns = list(dict.fromkeys([*FARE_FEATURES, *BUCKET_FEATURES, FARE_TARGET, BUCKET_TARGET]))
    rows, input_rows, sample_count = _model_rows(clean, columns, fraction, seed)
    try:
        fare = prepare.model_frame(rows, FARE_FEATURES, FARE_TARGET)
        fare_train, fare_test = sampling.random_split(fare, (0.8, 0.2), seed)
        lr_model = regression.fit_fare_regression(fare_train)
        reg = metrics.regression_metrics(regression.predict(lr_model, fare_test)).first()

        bucket = prepare.model_frame(rows, BUCKET_FEATURES, BUCKET_TARGET, label=None)
        indexer = prepare.fit_label_index(bucket)
        indexed = indexer.transform(bucket)
        distribution_rows = reports.class_distribution(bucket, BUCKET_TARGET).collect()
        cls_train, cls_test = sampling.random_split(indexed, (0.8, 0.2), seed)
        cls_model = classification.fit_bucket_classifier(cls_train)
        predicted = classification.predict_buckets(cls_model, cls_test).select(
            TRIP_ID, BUCKET_TARGET, "label", "prediction"
        )
        confusion_rows = reports.confusion_matrix(predicted).collect()
    finally:
        rows.unpersist()
    # Both tables have one row per class or class pair, so they are small and bounded.
    confusion = spark.createDataFrame(confusion_rows, "label double, prediction double, count bigint")
    distribution = spark.createDataFrame(distribution_rows, f"{BUCKET_TARGET} string, count bigint")
    cls = metrics.metrics_from_confusion(
        confusion.select(F.col("label").alias("l"), F.col("prediction").alias("p"), F.col("count").alias("n"))
    ).first()
    record = {
        "input_rows": input_rows,
        "sample_fraction": float(fraction),
        "sample_rows": sample_count,
        "rmse": reg["rmse"],
        "mae": reg["mae"],
        "r2": reg["r2"],
        "accuracy": cls["accuracy"],
        "f1": cls["f1"],
        "weighted_precision": cls["weighted_precision"],
        "weighted_recall": cls["weighted_recall"],
    }
    result = _one_row(spark, record, BASELINE_SCHEMA)
    paths = {name: f"{out_dir}/{name}" for name in ("metrics", "class_distribution", "confusion_matrix")}
    sinks.write_metrics(result, paths["metrics"])
    sinks.write_metrics(distribution, paths["class_distribution"])
    sinks.write_metrics(confusion, paths["confusion_matrix"])
    outputs = {"class_distribution": distribution, "confusion_matrix": confusion}
    return JobResult(result, outputs, paths, model={"regression": lr_model, "classifier": cls_model})


PIPELINE_SCHEMA = (
    "input_rows bigint, sample_fraction double, rows_used bigint, target string, features array<string>, "
    "rmse double, mae double, r2 double"
)


def run_pipeline(clean: DataFrame, out_dir: str, fraction: float = 1.0, seed: int = 42) -> JobResult:
    """Assemble, scale and regress as one reusable fitted pipeline; held-out error."""
    spark = clean.sparkSession
    model_rows, input_rows, used = _model_rows(clean, [*FARE_FEATURES, FARE_TARGET], fraction, seed)
    try:
        rows = prepare.fare_model_frame(model_rows)
        train, test = sampling.random_split(rows, (0.8, 0.2), seed)
        model = regression.fit_fare_pipeline(train)
        reg = metrics.regression_metrics(model.transform(test)).first()
    finally:
        model_rows.unpersist()
    record = {
        "input_rows": input_rows,
        "sample_fraction": float(fraction),
        "rows_used": used,
        "target": FARE_TARGET,
        "features": list(FARE_FEATURES),
        "rmse": reg["rmse"],
        "mae": reg["mae"],
        "r2": reg["r2"],
    }
    result = _one_row(spark, record, PIPELINE_SCHEMA)
    sinks.write_metrics(result, f"{out_dir}/metrics")
    return JobResult(result, {}, {"metrics": f"{out_dir}/metrics"}, model=model)


TUNING_SCHEMA = (
    "input_rows bigint, rows_used bigint, best_reg_param double, best_elastic_net_param double, "
    "rmse double, mae double, r2 double"
)


def run_tuning(clean: DataFrame, out_dir: str, fraction: float = 1.0, seed: int = 42) -> JobResult:
    """Pickup-period report over all clean rows, then grid search of the scaled fare
    model on a validation split, refit of the winner and held-out scoring."""
    spark = clean.sparkSession
    periods = reports.pickup_period_summary(clean)
    sinks.write_report_csv(periods, f"{out_dir}/pickup_period_summary")
    model_rows, input_rows, used = _model_rows(clean, [*FARE_FEATURES, FARE_TARGET], fraction, seed)
    try:
        rows = prepare.fare_model_frame(model_rows)
        train, test = sampling.random_split(rows, (0.8, 0.2), seed)
        tuned = regression.tune_fare_pipeline(train, seed=seed)
        grid = regression.tuning_report(spark, tuned)
        best = tuned.grid[tuned.best]
        reg = metrics.regression_metrics(tuned.model.transform(test)).first()
    finally:
        model_rows.unpersist()
    record = {
        "input_rows": input_rows,
        "rows_used": used,
        "best_reg_param": float(best["regParam"]),
        "best_elastic_net_param": float(best["elasticNetParam"]),
        "rmse": reg["rmse"],
        "mae": reg["mae"],
        "r2": reg["r2"],
    }
    result = _one_row(spark, record, TUNING_SCHEMA)
    grid_rows = [tuple(r) for r in grid.collect()]
    document = spark.createDataFrame(
        [
            (
                "train_validation_split",
                0.8,
                grid_rows,
                (record["best_reg_param"], record["best_elastic_net_param"]),
                (record["rmse"], record["mae"], record["r2"]),
                list(FARE_FEATURES),
                input_rows,
                used,
            )
        ],
        "method string, train_ratio double, "
        "param_grid array<struct<reg_param:double,elastic_net_param:double,validation_rmse:double,is_best:boolean>>, "
        "best_params struct<reg_param:double,elastic_net_param:double>, "
        "test_metrics struct<rmse:double,mae:double,r2:double>, features array<string>, "
        "input_rows bigint, rows_used bigint",
    )
    sinks.write_metrics(document, f"{out_dir}/metrics")
    return JobResult(
        result,
        {"grid": grid, "pickup_period_summary": periods, "record": document},
        {"metrics": f"{out_dir}/metrics", "pickup_period_summary": f"{out_dir}/pickup_period_summary"},
        model=tuned.model,
    )


NETWORK_SCHEMA = "train_rows bigint, test_rows bigint, epochs int, rmse double, mae double, r2 double"


#: Training rows that one task goes through between two averages of the network's weights.
ROWS_PER_SHARD = 250_000


def run_network(
    clean: DataFrame,
    out_dir: str,
    epochs: int = 1,
    batch_size: int = 32,
    max_rows: int | None = None,
    rounds_per_epoch: int = 4,
    shards: int | None = None,
    learning_rate: float = 0.001,
    seed: int = 42,
    positioned: DataFrame | None = None,
) -> JobResult:
    """Neural fare regression: every fifth row in trip_id order is test; inputs and
    label standardized with the statistics of the rows used; test error in dollars.

    ``positioned`` saves sorting the trips again where their fare model rows have been split
    already, by :func:`~fareline.operators.sampling.modulo_split`; ``max_rows`` does not cut them.

    Every sync round trains ``shards`` models side by side and averages them. By default there
    are as many as keep a task's share of a round at :data:`ROWS_PER_SHARD` rows, four at
    least, so more rows mean more tasks, not longer ones. The result depends on the number
    of shards, not on the layout of the input."""
    spark = clean.sparkSession
    if positioned is None:
        frame = sampling.cap_rows(prepare.fare_model_frame(clean), max_rows, [TRIP_ID])
        positioned = sampling.modulo_split(frame, [TRIP_ID], 5)
    columns = [*FARE_FEATURES, "label"]
    stats_rows = quality.feature_stats(positioned, columns).collect()
    stats = {r["column"]: (r["mean"], r["std"]) for r in stats_rows}
    # Positions are dense from 0, so the split sizes follow from the row count.
    n_rows = stats_rows[0]["row_count"] if stats_rows else 0
    n_test = (n_rows + 4) // 5
    n_train = n_rows - n_test
    shards = shards or max(4, -(-n_train // (rounds_per_epoch * ROWS_PER_SHARD)))
    z_cols = [f"z_{c}" for c in FARE_FEATURES]
    z = positioned.select(
        TRIP_ID,
        "position",
        "split",
        "label",
        *[((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(f"z_{c}") for c in FARE_FEATURES],
        ((F.col("label") - F.lit(stats["label"][0])) / F.lit(stats["label"][1])).alias("z_label"),
    )
    rows_path = f"{out_dir}/training_rows"
    network.write_training_rows(
        z.filter(F.col("split") == "train").select("position", *z_cols, "z_label"),
        rows_path,
        rounds_per_epoch,
        n_train + n_test,
    )
    model = network.fit_network(
        spark,
        rows_path,
        z_cols,
        "z_label",
        n_train + n_test,
        epochs=epochs,
        batch_size=batch_size,
        learning_rate=learning_rate,
        rounds_per_epoch=rounds_per_epoch,
        shards=shards,
        seed=seed,
        state_dir=f"{out_dir}/optimizer_state",
    )
    test = z.filter(F.col("split") == "test").select(TRIP_ID, "label", *z_cols)
    predictions = network.predict_network(model, test, stats["label"][0], stats["label"][1]).select(
        TRIP_ID, "label", "prediction"
    )
    predictions_path = f"{out_dir}/test_predictions"
    predictions.write.mode("overwrite").parquet(predictions_path)
    predictions = spark.read.parquet(predictions_path)
    reg = metrics.regression_metrics(predictions).first()
    result = _one_row(
        spark,
        {
            "train_rows": n_train,
            "test_rows": n_test,
            "epochs": epochs,
            "rmse": reg["rmse"],
            "mae": reg["mae"],
            "r2": reg["r2"],
        },
        NETWORK_SCHEMA,
    )
    history = network.history_frame(spark, model)
    record = spark.createDataFrame(
        [
            (
                n_train + n_test,
                n_train,
                n_test,
                epochs,
                batch_size,
                FARE_TARGET,
                list(FARE_FEATURES),
                [float(stats[c][0]) for c in FARE_FEATURES],
                [float(stats[c][1]) for c in FARE_FEATURES],
                float(stats["label"][0]),
                float(stats["label"][1]),
                list(network.LAYERS),
                [(h["epoch"], h["loss"], h["scaled_rmse"], h["scaled_mae"]) for h in model.history],
                (reg["row_count"], reg["rmse"], reg["mae"], reg["r2"]),
            )
        ],
        "rows_used bigint, train_rows bigint, test_rows bigint, epochs int, batch_size int, target string, "
        "features array<string>, feature_mean array<double>, feature_std array<double>, target_mean double, "
        "target_std double, architecture array<int>, "
        "training_history array<struct<epoch:int,loss:double,scaled_rmse:double,scaled_mae:double>>, "
        "test_metrics struct<row_count:bigint,rmse:double,mae:double,r2:double>",
    )
    sinks.write_metrics(record, f"{out_dir}/metrics")
    return JobResult(
        result,
        {"predictions": predictions, "history": history, "record": record},
        {"metrics": f"{out_dir}/metrics", "training_rows": rows_path, "predictions": predictions_path},
        model=model,
    )


def run_model_comparison(clean: DataFrame, out_dir: str, epochs: int = 1, trees: int = 20, depth: int = 8) -> JobResult:
    """Fit every kind of fare model on the same trips and rank them by their error on the same test trips.

    Every fifth row in trip_id order is test, for the network's job too; the trips are sorted
    once. ``mean`` predicts the training rows' mean fare, ``tariff`` the quoted fare; ``trees``
    is a random forest.
    """
    spark = clean.sparkSession
    split = sampling.modulo_split(prepare.fare_model_frame(clean), [TRIP_ID], 5)
    train, test = (split.where(F.col("split") == name).select(TRIP_ID, *FARE_FEATURES, "label") for name in ("train", "test"))
    train = spread(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        mean = train.agg(F.avg("label")).first()[0]
        ridge = regression.fit_fare_regression(train)
        forest = regression.fit_fare_trees(train, trees=trees, depth=depth)
    finally:
        train.unpersist()
    minutes = fx.estimated_duration("trip_distance", "pickup_hour")
    predicted = {
        "mean": test.withColumn("prediction", F.lit(mean)),
        "tariff": test.withColumn("prediction", fx.estimated_fare("trip_distance", minutes, "is_weekend")),
        "ridge": regression.predict(ridge, test),
        "trees": regression.predict(forest, test),
        "network": run_network(clean, f"{out_dir}/network", epochs=epochs, positioned=split).outputs["predictions"],
    }
    named = [df.select(F.lit(name).alias("model"), "label", F.col("prediction").cast("double")) for name, df in predicted.items()]
    scores = metrics.regression_metrics(reduce(DataFrame.unionByName, named), by=["model"]).withColumnRenamed("row_count", "test_rows")
    ranked = scores.withColumn("model_rank", F.row_number().over(Window.orderBy("rmse", "model")))
    path = f"{out_dir}/metrics"
    sinks.write_metrics(ranked, path)
    return JobResult(sinks.read_metrics(spark, path, ranked.schema), paths={"metrics": path})
