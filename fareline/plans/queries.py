"""Named queries over a data folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<data_dir>/<table>.parquet``, a file or a folder of files),
and returns a DataFrame. Jobs store their output in the session's shared work
folder (``spark.checkpoint.dir``); table, report and export jobs replace what they
stored for the same data folder before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fareline.models import classification, metrics, prepare, regression
from fareline.operators import cleaning, drift, quality, reports, routes, sampling, sql
from fareline.plans import jobs
from fareline.schema import BUCKET_TARGET, FARE_FEATURES, TRIP_ID
from fareline.session import output_dir, run_dir, spread
from fareline.sources import sinks
from fareline.sources.trips import read_clean, read_trips, trip_table_path


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, trip_table_path(data_dir, "yellow_trips"))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(raw_trips(spark, data_dir))


# -- cleaning -----------------------------------------------------------------


def trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips projected to trip_id and the eleven source columns."""
    return cleaning.select_trip_columns(raw_trips(spark, data_dir))


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected trips whose required fields are all present."""
    return cleaning.drop_incomplete(trip_columns(spark, data_dir))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every projected trip with its eight derived features, unfiltered."""
    return cleaning.add_trip_features(trip_columns(spark, data_dir))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips inside all seven validity ranges."""
    return cleaning.filter_valid(trip_features(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, valid, enriched trips."""
    return clean(spark, data_dir)


# -- reports ------------------------------------------------------------------


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_hour(clean(spark, data_dir))


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_type_summary(clean(spark, data_dir))


def distance_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distance_bucket_summary(clean(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue(clean(spark, data_dir))


def weekend_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekend_bucket_summary(clean(spark, data_dir))


def pickup_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pickup_period_summary(clean(spark, data_dir))


def pickup_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and averages per pickup zone, named from the zone lookup."""
    zones = spark.read.parquet(trip_table_path(data_dir, "taxi_zones"))
    return reports.pickup_zone_summary(clean(spark, data_dir), zones)


def zone_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and hour, with the share of each hour's busiest zone."""
    zones = spark.read.parquet(trip_table_path(data_dir, "taxi_zones"))
    return reports.zone_demand_by_hour(clean(spark, data_dir), zones)


def late_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch, the events that arrived more than 15 minutes after they happened."""
    return reports.late_delivery_summary(spark.read.parquet(trip_table_path(data_dir, "trip_events")))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile travel times per route and period of the day."""
    return routes.route_travel_times(clean(spark, data_dir))


def latest_comparable_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip's fare beside that of the last trip finished on its route."""
    return routes.latest_comparable_fare(clean(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once per pickup zone and date."""
    return routes.trips_in_progress(clean(spark, data_dir))


def zone_vehicle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips leaving and reaching each zone per hour, and the balance over the day."""
    return routes.zone_vehicle_balance(clean(spark, data_dir))


# -- profiles -----------------------------------------------------------------


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in each required raw column before cleaning."""
    return quality.null_counts(raw_trips(spark, data_dir))


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of passengers, distance, fare and total over raw trips."""
    return quality.numeric_ranges(raw_trips(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and null count of each clean-table column."""
    return quality.column_profile(clean(spark, data_dir))


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, kept rows, removed rows and the kept share."""
    return quality.retention_summary(raw_trips(spark, data_dir))


def retention_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and kept rows per input file."""
    return quality.retention_by_file(raw_trips(spark, data_dir))


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts, ranges and retention of raw trips in one pass."""
    return quality.raw_quality_profile(raw_trips(spark, data_dir))


def event_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the trip events lies from the fare model's training rows."""
    events = spark.read.parquet(trip_table_path(data_dir, "trip_events"))
    shared = [c for c in FARE_FEATURES if c in events.columns]
    return drift.feature_drift(fare_model_frame(spark, data_dir), events, shared)


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and floored population deviation of the fare inputs and label."""
    return quality.feature_stats(fare_model_frame(spark, data_dir), [*FARE_FEATURES, "label"])


# -- previews, samples and splits ---------------------------------------------


def trip_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` clean trips in trip_id order."""
    return reports.preview(clean(spark, data_dir), n, order_by=[TRIP_ID])


def capped_training_rows(spark: SparkSession, data_dir: str, max_rows: int | None = 10_000) -> DataFrame:
    """The first ``max_rows`` fare model rows in trip_id order."""
    return sampling.cap_rows(fare_model_frame(spark, data_dir), max_rows, [TRIP_ID])


def sample_trips(spark: SparkSession, data_dir: str, fraction: float = 0.03, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of clean trips."""
    return sampling.sample_rows(clean(spark, data_dir), fraction, seed)


def sampled_trips_by_hour(spark: SparkSession, data_dir: str, fraction: float = 0.03, seed: int = 42) -> DataFrame:
    """Demand and average fare by hour estimated from a Bernoulli sample of clean trips."""
    sampled = sampling.sample_rows(clean(spark, data_dir), fraction, seed)
    return (
        sampled.groupBy("pickup_hour")
        .agg(F.count(F.lit(1)).alias("sampled_trips"), F.avg("fare_amount").alias("avg_fare"))
        .select(
            "pickup_hour",
            "sampled_trips",
            F.round(F.col("sampled_trips") / F.lit(fraction)).cast("bigint").alias("estimated_trip_count"),
            "avg_fare",
        )
        .orderBy("pickup_hour")
    )


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded random 80/20 split of the fare model rows: trip_id and split."""
    rows = fare_model_frame(spark, data_dir)
    return sampling.label_split(rows, ("train", "test"), (0.8, 0.2), seed).select(TRIP_ID, "split")


def every_fifth_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position in trip_id order; every fifth fare model row (position mod 5 = 0) is test."""
    rows = fare_model_frame(spark, data_dir).select(TRIP_ID)
    return sampling.modulo_split(rows, [TRIP_ID], 5).select(TRIP_ID, "position", "split")


# -- periods and the fixed tariff ---------------------------------------------


# -- model inputs -------------------------------------------------------------


def fare_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_id, the nine fare inputs and the fare as label, complete rows only."""
    return prepare.fare_model_frame(clean(spark, data_dir))


def bucket_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_id, the ten classifier inputs and the distance bucket, complete rows only."""
    return prepare.bucket_model_frame(clean(spark, data_dir))


def fare_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine fare inputs packed into one ordered vector (as array<double>)."""
    rows = prepare.assemble_features(fare_model_frame(spark, data_dir), FARE_FEATURES)
    return prepare.features_as_array(rows.select(TRIP_ID, "features", "label"))


def scaled_fare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare inputs divided by their sample deviations, without centring."""
    rows = prepare.assemble_features(fare_model_frame(spark, data_dir), FARE_FEATURES)
    scaled = prepare.scale_features(rows)
    return prepare.features_as_array(scaled.select(TRIP_ID, "scaled_features", "label"), "scaled_features")


def standardized_fare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored fare inputs and label with floored population deviations."""
    rows = fare_model_frame(spark, data_dir)
    stats = quality.stats_map(quality.feature_stats(rows, [*FARE_FEATURES, "label"]))
    return prepare.standardize(rows, stats, FARE_FEATURES).select(TRIP_ID, "standardized", "standardized_label")


def bucket_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance buckets numbered by frequency (most frequent 0), with their counts."""
    rows = bucket_model_frame(spark, data_dir)
    model = prepare.fit_label_index(rows)
    counts = reports.class_distribution(rows, BUCKET_TARGET)
    return prepare.label_index_table(model, counts)


def bucket_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distance bucket among the rows usable by both models, largest first."""
    rows = prepare.both_models_frame(clean(spark, data_dir))
    return reports.class_distribution(rows, BUCKET_TARGET)


# -- fitted models ------------------------------------------------------------


def _ridge_on_all_rows(spark: SparkSession, data_dir: str):
    rows = spread(fare_model_frame(spark, data_dir))
    return rows, regression.fit_fare_regression(rows)


def ridge_fare_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the ridge fare regression fitted on all model rows."""
    _, model = _ridge_on_all_rows(spark, data_dir)
    return regression.coefficient_table(spark, model, FARE_FEATURES)


def fare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row's fare predicted by the ridge model fitted on all rows."""
    rows, model = _ridge_on_all_rows(spark, data_dir)
    return regression.predict(model, rows).select(TRIP_ID, "label", "prediction")


def fare_regression_unit(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out predictions of the scaled ridge pipeline fitted on an 80% split."""
    train, test = sampling.random_split(spread(fare_model_frame(spark, data_dir)), (0.8, 0.2), seed)
    model = regression.fit_fare_pipeline(train)
    return model.transform(test).select(TRIP_ID, "label", "prediction")


def bucket_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out predictions of the multinomial bucket classifier."""
    rows = spread(bucket_model_frame(spark, data_dir))
    indexed = prepare.fit_label_index(rows).transform(rows)
    train, test = sampling.random_split(indexed, (0.8, 0.2), seed)
    model = classification.fit_bucket_classifier(train)
    return classification.predict_buckets(model, test).select(TRIP_ID, BUCKET_TARGET, "label", "prediction")


def bucket_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of true against predicted bucket index over held-out trips."""
    return reports.confusion_matrix(bucket_classifier(spark, data_dir))


def bucket_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted F1, precision and recall of the bucket classifier."""
    return metrics.classification_metrics(bucket_classifier(spark, data_dir))


def fare_grid_search(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Validation RMSE of the scaled fare model at each regularisation grid point."""
    train, _ = sampling.random_split(spread(fare_model_frame(spark, data_dir)), (0.8, 0.2), seed)
    return regression.tuning_report(spark, regression.tune_fare_pipeline(train, seed=seed))


# -- jobs ---------------------------------------------------------------------


def process_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, clean, store by month and report raw trips; returns retention figures."""
    return jobs.run_processing(raw_trips(spark, data_dir), output_dir(spark, "process_trips", data_dir)).result


def materialize_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean table (Monday = 0 weekdays) and count raw and kept rows per file."""
    out = output_dir(spark, "materialize_clean_trips", data_dir)
    return jobs.materialize_clean(raw_trips(spark, data_dir), f"{out}/clean_trips")


def screen_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store accepted and quarantined trips; the refused trips with all their reasons."""
    return jobs.run_screening(raw_trips(spark, data_dir), output_dir(spark, "screen_raw_trips", data_dir)).result


def refresh_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table by month after two deliveries, the second of them received twice.

    The first delivery holds the trips up to the median trip_id."""
    raw = raw_trips(spark, data_dir)
    path = f"{run_dir(spark, 'refresh_clean_trips')}/clean_trips"
    ranked = sampling.with_position(raw.select(TRIP_ID), [TRIP_ID])
    middle = ranked.where(F.col("position") == F.lit((raw.count() - 1) // 2)).first()
    first = F.col(TRIP_ID) <= F.lit(middle[TRIP_ID] if middle else 0)
    for delivery in (first, ~first, ~first):
        jobs.refresh_clean(raw.where(delivery), path)
    return (
        read_clean(spark, path, [TRIP_ID, "pickup_month"])
        .groupBy("pickup_month")
        .agg(F.count(F.lit(1)).alias("trip_count"), F.count_if(first).alias("first_count"), F.count_if(~first).alias("added_count"))
        .orderBy("pickup_month")
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand per zone expected for the coming week, beside what happened."""
    zones = spark.read.parquet(trip_table_path(data_dir, "taxi_zones"))
    return jobs.run_demand_forecast(clean(spark, data_dir), zones, run_dir(spark, "zone_demand_forecast")).result


def mergeable_trip_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, routes served and typical fare of the last 28 days, from stored daily summaries."""
    return jobs.run_trip_sketches(clean(spark, data_dir), run_dir(spark, "mergeable_trip_sketches")).result


def monthly_fare_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the ridge fare model on each month, fitted on all earlier months."""
    return jobs.run_monthly_backtest(clean(spark, data_dir), run_dir(spark, "monthly_fare_backtest")).result


def fare_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kind of fare model scored on the same test trips and ranked."""
    return jobs.run_model_comparison(clean(spark, data_dir), run_dir(spark, "fare_model_comparison")).result


def baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regressor and bucket classifier on all model rows; one metrics record."""
    return jobs.run_baseline_models(clean(spark, data_dir), run_dir(spark, "baseline_models"), 1.0).result


def sampled_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline models fitted on a seeded 3% sample of the model rows."""
    return jobs.run_baseline_models(clean(spark, data_dir), run_dir(spark, "sampled_baseline_models"), 0.03).result


def scaled_fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble-scale-regress pipeline fitted as one unit; held-out error."""
    return jobs.run_pipeline(clean(spark, data_dir), run_dir(spark, "scaled_fare_regression")).result


def tuned_fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-searched scaled fare model refitted and scored on held-out trips."""
    return jobs.run_tuning(clean(spark, data_dir), run_dir(spark, "tuned_fare_regression")).result


def _network(spark: SparkSession, data_dir: str, epochs: int) -> jobs.JobResult:
    return jobs.run_network(clean(spark, data_dir), run_dir(spark, "network_fare_regression"), epochs=epochs)


def network_fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neural fare regressor trained across the cluster; test error in dollars."""
    return _network(spark, data_dir, 1).result


def network_fare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar predictions of the neural regressor for every fifth model row."""
    return _network(spark, data_dir, 1).outputs["predictions"]


def network_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch loss and standardized errors of a two-epoch training run."""
    return _network(spark, data_dir, 2).outputs["history"]


# -- storage ------------------------------------------------------------------


def read_raw_trips(spark: SparkSession, data_dir: str, pattern: str = "*.parquet") -> DataFrame:
    """Every row of every matching trip file, stored names and types."""
    return read_trips(spark, trip_table_path(data_dir, "yellow_trips"), pattern)


def write_clean_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean trips by pickup month; rows per stored month, read back."""
    path = f"{output_dir(spark, 'write_clean_by_month', data_dir)}/clean_trips"
    sinks.write_partitioned(clean(spark, data_dir), path, "pickup_month")
    stored = read_clean(spark, path, ["pickup_month"])
    return stored.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("row_count")).orderBy("pickup_month")


def read_clean_trips(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Clean trips stored by month and read back in clean column order."""
    path = f"{run_dir(spark, 'read_clean_trips')}/clean_trips"
    sinks.write_partitioned(clean(spark, data_dir), path, "pickup_month")
    return read_clean(spark, path, columns)


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly report stored as one headed CSV file and read back."""
    report = trips_by_hour(spark, data_dir)
    path = f"{output_dir(spark, 'write_report_csv', data_dir)}/trips_by_hour"
    sinks.write_report_csv(report, path)
    return sinks.read_csv(spark, path, report.schema)


def trips_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip files converted to headed CSV, one folder per file stem; rows written per stem."""
    return sinks.parquet_to_csv(raw_trips(spark, data_dir), f"{output_dir(spark, 'trips_to_csv', data_dir)}/csv")


def trip_file_preview(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Schema with row and null counts of the raw table; the first ``n`` rows by
    trip_id are exported as a headed CSV file."""
    raw = raw_trips(spark, data_dir)
    sinks.export_preview(raw, f"{output_dir(spark, 'trip_file_preview', data_dir)}/preview", n, (TRIP_ID,))
    return quality.column_profile(raw)


def sql_over_trips(spark: SparkSession, data_dir: str, query: str = sql.TIPS_BY_WEEKDAY_SQL) -> DataFrame:
    """A SQL statement over clean trips exposed as the view ``taxi_trips``."""
    return sql.sql_over_trips(clean(spark, data_dir), query)
