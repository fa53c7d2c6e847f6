"""Queries for training data preparation, model training, end-to-end jobs and experiments."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.defaults import FEATURES, LABEL
from closecall.functions.times import date_of
from closecall.models import clusters, dataset, experiments, per_symbol, pooled
from closecall.models.logistic import parameter_columns
from closecall.operators.monitoring import log_summary
from closecall.plans import backfill, ingest, nightly, publish, training
from closecall.plans.training import RunSettings
from closecall.queries import RUN_TIME
from closecall.schemas import RAW_TABLE_NAMES
from closecall.sources.inputs import read_input
from closecall.sources.warehouse import Warehouse

BACKFILL_RANGE = (dt.date(2024, 9, 30), dt.date(2025, 9, 19))


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "training_features")


def _read_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_symbol.split_features(_read_features(spark, data_dir))


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_symbol.fit_models(_read_split_features(spark, data_dir))


def daily_signals(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly pipeline end to end, from landed responses to served signals."""
    return nightly.daily_signals(
        Warehouse.scratch(spark), data_dir, RunSettings(run_time)
    )


def rebuild_signals(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly pipeline over the full stored history."""
    return nightly.rebuild_signals(
        Warehouse.scratch(spark), data_dir, RunSettings(run_time)
    )


def incremental_signals(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Run two nightly incremental merges with retraining, and return the logged predictions and metrics."""
    warehouse = Warehouse.scratch(spark)
    previous_run_time = run_time - dt.timedelta(days=1)
    publish.register_external_tables(warehouse, data_dir, RAW_TABLE_NAMES)
    in_first_batch = date_of("fetched_at") <= previous_run_time.date()
    for batch_time, batch_filter in (
        (previous_run_time, in_first_batch),
        (run_time, ~in_first_batch),
    ):
        landed = {
            feed: responses.where(batch_filter)
            for feed, responses in ingest.read_landed(spark, data_dir).items()
        }
        nightly.incremental_signals(warehouse, landed, RunSettings(batch_time))
    metrics, predictions = (publish.scan(warehouse, name) for name in publish.LOG_NAMES)
    joined_df = predictions.withColumn("run_date", date_of("inserted_at")).join(
        metrics.withColumn("run_date", date_of("trained_at")),
        ["run_date", "symbol", "model_version"],
    )
    return joined_df.select(
        "run_date",
        "symbol",
        "date",
        "p_up",
        "pred_label",
        "auc",
        "accuracy",
        "n_rows",
        "model_version",
    )


def backfill_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed training runs into copies of the metrics and prediction logs, and return the new rows."""
    warehouse = Warehouse.scratch(spark)
    publish.register_external_tables(warehouse, data_dir, RAW_TABLE_NAMES)
    nightly.import_history(warehouse, data_dir, publish.LOG_NAMES)
    return backfill.backfill_signals(warehouse, *BACKFILL_RANGE)


def latest_feature_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in the feature table."""
    return dataset.latest_feature_date(_read_features(spark, data_dir))


def latest_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows for the latest date."""
    return dataset.rows_on_latest_date(_read_features(spark, data_dir))


def training_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last two years of the feature table."""
    return dataset.training_window(_read_features(spark, data_dir))


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows in the training window as a numeric matrix with no missing values."""
    return dataset.prepare_training_rows(_read_features(spark, data_dir))


def class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's row count and class distribution in the training window."""
    return dataset.class_distribution(prepare_training_rows(spark, data_dir))


def eligible_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's training eligibility, with a reason if it is ineligible."""
    return dataset.eligible_symbols(_read_features(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each eligible symbol's rows chronologically into a weighted training set and a test set."""
    return _read_split_features(spark, data_dir).select(
        "symbol", "date", LABEL, "split", "weight"
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class weight and training row count per symbol and label."""
    grouped = dataset.training_rows(_read_split_features(spark, data_dir)).groupBy(
        "symbol", LABEL, "weight"
    )
    return grouped.agg(F.count("*").alias("n_rows"))


def fit_models(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Fit and save one logistic model per symbol, and read the coefficients back."""
    saved_models = training.save_models(
        Warehouse.scratch(spark), _models(spark, data_dir), RunSettings(run_time)
    )
    return saved_models.select("symbol", "n_train", *parameter_columns())


def attach_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each modelled symbol's imputed feature rows to its model parameters."""
    joined_df = per_symbol.attach_models(
        dataset.fill_features(_read_features(spark, data_dir)), _models(spark, data_dir)
    )
    return joined_df.select("symbol", "date", *FEATURES, *parameter_columns())


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holdout row with its symbol's model."""
    split_df = _read_split_features(spark, data_dir)
    scored_df = per_symbol.score_rows(
        dataset.holdout_rows(split_df), per_symbol.fit_models(split_df)
    )
    return scored_df.select("symbol", "date", "p_up", "pred_label", LABEL)


def _compute_holdout_metric(
    spark: SparkSession, data_dir: str, metric: str
) -> DataFrame:
    split_df = _read_split_features(spark, data_dir)
    metrics = per_symbol.evaluate_holdout(split_df, per_symbol.fit_models(split_df))
    return metrics.select("symbol", F.col("n_scored").alias("n_test"), metric)


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ROC AUC of each evaluated model."""
    return _compute_holdout_metric(spark, data_dir, "auc")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout accuracy of each evaluated model."""
    return _compute_holdout_metric(spark, data_dir, "accuracy")


def train_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per symbol and return its parameters and holdout metrics."""
    trained_models = per_symbol.train_per_symbol(_read_features(spark, data_dir))
    return trained_models.select(
        "symbol", "auc", "accuracy", "n_rows", *parameter_columns()
    )


def predict_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each modelled symbol's prediction for the latest date."""
    return per_symbol.predict_latest(
        _read_features(spark, data_dir), _models(spark, data_dir)
    )


def prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the log-odds of the latest predictions."""
    return per_symbol.prediction_contributions(
        _read_features(spark, data_dir), _models(spark, data_dir)
    )


def write_metrics(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Train the models, log their holdout metrics and read the log back."""
    trained_models = per_symbol.train_per_symbol(_read_features(spark, data_dir))
    return training.write_metrics(
        Warehouse.scratch(spark), trained_models, RunSettings(run_time)
    ).read()


def write_predictions(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Train the models, log their latest predictions and read the log back."""
    predictions = predict_latest(spark, data_dir)
    return training.write_predictions(
        Warehouse.scratch(spark), predictions, RunSettings(run_time)
    ).read()


def train_and_predict(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Run the training job and return each model's logged metrics and prediction for the latest date."""
    return training.train_and_predict(
        Warehouse.scratch(spark), _read_features(spark, data_dir), RunSettings(run_time)
    )


def append_model_history(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Append two runs to the existing logs, restarting the first midway, and summarize each symbol's history."""
    warehouse = Warehouse.scratch(spark)
    features = _read_features(spark, data_dir)
    nightly.import_history(warehouse, data_dir, publish.LOG_NAMES)
    training.train_and_log(warehouse, features, RunSettings(run_time))
    training.train_and_predict(warehouse, features, RunSettings(run_time))
    training.train_and_predict(
        warehouse, features, RunSettings(run_time + dt.timedelta(minutes=5))
    )
    return log_summary(*[publish.scan(warehouse, name) for name in publish.LOG_NAMES])


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each symbol's model on four walk-forward folds."""
    return experiments.walk_forward_validation(prepare_training_rows(spark, data_dir))


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five regularization strengths per symbol on the holdout set."""
    return experiments.tune_regularization(_read_split_features(spark, data_dir))


def feed_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the price, news and earnings features contribute to each symbol's model."""
    return experiments.feed_ablation(_read_split_features(spark, data_dir))


def pooled_model(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Train one logistic model on all symbols, regardless of history length, and return its latest predictions."""
    settings = RunSettings(run_time, pooled.POOLED_VERSION)
    return training.train_pooled_model(
        Warehouse.scratch(spark), _read_features(spark, data_dir), settings
    )


def challenger_model(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Score the holdout month with a random forest trained on all symbols."""
    settings = RunSettings(run_time, pooled.CHALLENGER_VERSION)
    return training.train_challenger(
        Warehouse.scratch(spark), _read_features(spark, data_dir), settings
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by volatility and news intensity."""
    return clusters.cluster_symbols(prepare_training_rows(spark, data_dir))
