"""Training jobs that fit and save models, then log their metrics and predictions."""

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall import defaults
from closecall.defaults import LABEL
from closecall.functions.times import utc_now, to_naive_utc
from closecall.models import pooled
from closecall.models.dataset import holdout_rows, rows_on_latest_date, pooled_split
from closecall.models.per_symbol import predict_latest, train_per_symbol
from closecall.sources.tables import Table
from closecall.sources.warehouse import MART, Warehouse, append_with_audit_timestamp

logger = logging.getLogger(__name__)

_MAX_SYMBOLS_IN_WARNING = 20


@dataclass(frozen=True)
class RunSettings:
    """Training run configuration. The model version and run time identify the run in the log tables."""

    run_time: dt.datetime = field(default_factory=utc_now)
    model_version: str = defaults.MODEL_VERSION
    lookback_days: int = defaults.LOOKBACK_DAYS
    min_rows: int = defaults.MIN_ROWS
    max_iterations: int = defaults.MAX_ITERATIONS

    @property
    def name(self) -> str:
        """The batch name that makes this run's appends idempotent across restarts."""
        return f"{to_naive_utc(self.run_time):%Y%m%dT%H%M%S.%f}-{self.model_version}"


def append_run(
    table: Table, df: DataFrame, audit_column: str, run: RunSettings
) -> Table:
    """Append rows once per run, adding the model version and run timestamp."""
    versioned_df = df.withColumn("model_version", F.lit(run.model_version))
    return append_with_audit_timestamp(
        table, versioned_df, audit_column, run.run_time, run.name
    )


def save_models(
    warehouse: Warehouse, models: DataFrame, run: RunSettings, name: str = "ml_models"
) -> DataFrame:
    """Idempotently append a run's models to a model table and return the saved rows.

    Models that did not converge are saved with ``converged`` set to false and logged in a warning.
    """
    saved_models = append_run(
        warehouse.table(MART, name), models, "trained_at", run
    ).read(run.name)
    unconverged_df = saved_models.where(~F.col("converged")).select(
        saved_models.columns[0]
    )
    if examples := [row[0] for row in unconverged_df.take(_MAX_SYMBOLS_IN_WARNING)]:
        logger.warning(
            "%d models in %s did not converge, among them %s",
            unconverged_df.count(),
            name,
            examples,
        )
    return saved_models


def load_models(
    warehouse: Warehouse, run: RunSettings | None = None, name: str = "ml_models"
) -> DataFrame:
    """Load the models saved by a run, defaulting to the run with the latest run time."""
    table = warehouse.table(MART, name)
    return table.read(run.name if run else max(table.batches(), default=None))


def write_metrics(warehouse: Warehouse, metrics: DataFrame, run: RunSettings) -> Table:
    """Append one row per model to the metrics log, including models with null metrics."""
    log_df = metrics.select("symbol", "auc", "accuracy", "n_rows")
    return append_run(
        warehouse.table(MART, "ml_model_metrics"), log_df, "trained_at", run
    )


def write_predictions(
    warehouse: Warehouse, predictions: DataFrame, run: RunSettings
) -> Table:
    """Append a run's predictions to the prediction log."""
    log_df = predictions.select("date", "symbol", "p_up", "pred_label")
    return append_run(
        warehouse.table(MART, "ml_predictions_daily"), log_df, "inserted_at", run
    )


def train_and_log(
    warehouse: Warehouse, features: DataFrame, run: RunSettings
) -> DataFrame:
    """Fit and save the per-symbol models, log their metrics and return the models."""
    trained_models = train_per_symbol(
        features, run.lookback_days, run.min_rows, run.max_iterations
    )
    models = save_models(warehouse, trained_models, run)
    write_metrics(warehouse, models, run)
    return models


def train_and_predict(
    warehouse: Warehouse, features: DataFrame, run: RunSettings
) -> DataFrame:
    """Run the training job and return each model's logged metrics joined to its logged prediction, if any.

    Rerunning with the same settings reuses the saved models and writes only the missing outputs.
    """
    models = train_and_log(warehouse, features, run)
    predictions = write_predictions(
        warehouse, predict_latest(features, models), run
    ).read(run.name)
    metrics = warehouse.table(MART, "ml_model_metrics").read(run.name)
    return metrics.join(predictions, ["symbol", "model_version"], "left").select(
        "symbol",
        "auc",
        "accuracy",
        "n_rows",
        "date",
        "p_up",
        "pred_label",
        "model_version",
    )


def train_pooled_model(
    warehouse: Warehouse, features: DataFrame, run: RunSettings
) -> DataFrame:
    """Fit and save one model across all symbols, then score every symbol on the latest date."""
    split_df, _ = pooled_split(features, run.lookback_days)
    model = save_models(
        warehouse,
        pooled.fit_pooled_model(split_df, run.model_version),
        run,
        "ml_pooled_models",
    )
    holdout_metrics = pooled.evaluate_pooled_scores(
        pooled.score_with_pooled_model(holdout_rows(split_df), model)
    )
    latest_scores = pooled.score_with_pooled_model(rows_on_latest_date(features), model)
    return latest_scores.select(
        "symbol",
        "date",
        "p_up",
        "pred_label",
        holdout_metrics.select("auc").scalar().alias("auc"),
    )


def _load_or_fit_forest(
    warehouse: Warehouse, split_df: DataFrame, n_train: int, run: RunSettings
) -> PipelineModel:
    """Load the random forest from ``models/<run name>``, or fit and save it if it does not exist."""
    root = warehouse.root
    if root.holds("models", run.name):
        return PipelineModel.load(root.path_of("models", run.name))
    model = pooled.fit_challenger(split_df, n_train)
    temp_name = root.draft_name()
    model.save(root.path_of(temp_name))
    root.create("models")
    root.commit(temp_name, "models", run.name)
    return model


def train_challenger(
    warehouse: Warehouse, features: DataFrame, run: RunSettings
) -> DataFrame:
    """Fit and save a pooled random forest, log its holdout metrics and return the scored holdout rows.

    Metrics are written to ``ml_pooled_metrics`` to keep them out of the per-symbol logs and panels.
    """
    split_df, n_train = pooled_split(features, run.lookback_days)
    if not n_train:
        return split_df.select(
            "symbol",
            "date",
            F.lit(0.0).alias("p_up"),
            F.lit(0).alias("pred_label"),
            LABEL,
        )
    scored_df = pooled.score_with_challenger(
        holdout_rows(split_df), _load_or_fit_forest(warehouse, split_df, n_train, run)
    )
    holdout_metrics = pooled.evaluate_pooled_scores(
        scored_df.withColumn("model_version", F.lit(run.model_version))
    )
    log_df = holdout_metrics.select(
        "auc", "accuracy", (F.col("n_scored") + n_train).alias("n_rows")
    )
    append_run(warehouse.table(MART, "ml_pooled_metrics"), log_df, "trained_at", run)
    return scored_df.select("symbol", "date", "p_up", "pred_label", LABEL)


def calibrate(warehouse: Warehouse, resolved_predictions: DataFrame) -> Table:
    """Fit a probability calibration per model version on resolved predictions and save the results."""
    return warehouse.table(MART, "ml_calibrations").replace(
        pooled.fit_calibration(resolved_predictions)
    )
