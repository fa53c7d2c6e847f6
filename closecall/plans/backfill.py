"""Backfill the metrics and prediction logs for dates with no nightly training run."""

import datetime as dt
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.defaults import FEATURES, LABEL
from closecall.functions.times import date_of
from closecall.models.dataset import chronological_split, fill_features
from closecall.models.per_symbol import score_rows, train_on_split
from closecall.operators.facts import symbol_date_window
from closecall.operators.features import assemble_features
from closecall.operators.selection import on_or_after
from closecall.operators.versions import deduplicate_raw_tables
from closecall.plans import publish
from closecall.plans.training import RunSettings
from closecall.schemas import MODEL_METRICS, PREDICTIONS, RAW_TABLE_NAMES, RawTables
from closecall.session import materialize
from closecall.sources.tables import Table
from closecall.sources.warehouse import MART, Warehouse

RUN_HOUR = 22


def missing_run_dates(
    metrics: DataFrame, start_date: dt.date, end_date: dt.date
) -> list[dt.date]:
    """Return the dates from ``start_date`` through ``end_date`` on which no model was trained."""
    trained_dates = (
        metrics.where(on_or_after(metrics, "trained_at", F.lit(start_date)))
        .select(date_of("trained_at"))
        .distinct()
    )
    all_dates = {
        start_date + dt.timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    }
    return sorted(all_dates - {run_date for (run_date,) in trained_dates.collect()})


def replay_nightly_runs(
    features: DataFrame, run_dates: list[dt.date], run: RunSettings
) -> DataFrame:
    """Compute what training would have logged on each run date, using a full-history feature mart.

    Features have no lookahead, so one mart serves every run date once labels not yet known on that date
    are reset to 0. All dates are trained in one job, with each (run date, symbol) as a separate series.
    """
    feature_dates = sorted(
        date for (date,) in features.select("date").distinct().collect()
    )
    windows = [
        [run_date, feature_dates[n_available - 1]]
        for run_date in run_dates
        if (n_available := bisect_right(feature_dates, run_date))
    ]
    run_date = F.col("window")[0]
    latest_date = F.col("window")[1]
    as_of_features = (
        features.withColumn("labelled_on", F.lead("date").over(symbol_date_window()))
        .withColumn("window", F.explode(F.lit(windows).cast("array<array<date>>")))
        .where(F.datediff(latest_date, "date").between(0, run.lookback_days))
        .select(
            F.struct(run_date.alias("run_date"), "symbol").alias("symbol"),
            "date",
            *FEATURES,
            F.when(F.col("labelled_on") <= run_date, F.col(LABEL))
            .otherwise(0)
            .alias(LABEL),
            (F.col("date") == latest_date).alias("is_latest"),
        )
    )
    models = materialize(
        train_on_split(
            chronological_split(fill_features(as_of_features), run.min_rows),
            run.max_iterations,
        )
    )
    predictions = score_rows(as_of_features.where("is_latest"), models).select(
        "symbol", "date", "p_up", "pred_label"
    )
    results = models.join(predictions, "symbol", "left").withColumn(
        "model_version", F.lit(run.model_version)
    )
    return results.select(
        "symbol.*",
        "auc",
        "accuracy",
        "n_rows",
        "date",
        "p_up",
        "pred_label",
        "model_version",
    )


def _log_results(results: Table, metrics: Table, predictions: Table) -> None:
    """Append each saved result batch that is missing from the logs, writing metrics before predictions."""
    run_ts = F.timestamp_add(
        "HOUR", F.lit(RUN_HOUR), F.col("run_date").cast("timestamp_ntz")
    )
    for batch in sorted(set(results.batches()) - set(predictions.batches())):
        batch_df = results.read(batch).withColumns(
            {"trained_at": run_ts, "inserted_at": run_ts}
        )
        metrics.append(batch_df.select(MODEL_METRICS.names), batch)
        predictions.append(
            batch_df.dropna(subset="date").select(PREDICTIONS.names), batch
        )


def backfill_signals(
    warehouse: Warehouse,
    start_date: dt.date,
    end_date: dt.date,
    run: RunSettings | None = None,
) -> DataFrame:
    """Train and score each missed date in a range from the published raw tables, and return the logged results.

    Results are saved before either log is updated. A date no longer counts as missed once its metrics
    are logged, so a restarted job first finishes logging any saved results.
    """
    metrics, predictions = (
        warehouse.table(MART, name).create() for name in publish.LOG_NAMES
    )
    results = warehouse.table(MART, "ml_backfills")
    _log_results(results, metrics, predictions)

    run_dates = missing_run_dates(metrics.read(with_periods=True), start_date, end_date)
    raw = RawTables(*[publish.scan(warehouse, name) for name in RAW_TABLE_NAMES]).where(
        F.lit(bool(run_dates))
    )
    features = materialize(assemble_features(deduplicate_raw_tables(raw), hot=None))
    batch = f"backfill-{len(results.batches()) + 1:06d}"
    results.append(
        replay_nightly_runs(features, run_dates, run or RunSettings()), batch
    )
    _log_results(results, metrics, predictions)
    return results.read(batch)
