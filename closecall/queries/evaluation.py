"""Model evaluation queries for realized performance, coverage and drift."""

from pyspark.sql import DataFrame, SparkSession

from closecall.models.dataset import in_last_days, prepare_training_rows
from closecall.operators import monitoring, outcomes, sketches
from closecall.operators.versions import daily_closes, final_predictions
from closecall.plans.training import calibrate
from closecall.sources.inputs import read_input
from closecall.sources.warehouse import Warehouse


def _final(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_predictions(read_input(spark, data_dir, "ml_predictions_daily"))


def _closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_closes(read_input(spark, data_dir, "raw_prices"))


def _read_resolved_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.resolved_predictions(
        _final(spark, data_dir), _closes(spark, data_dir)
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each final prediction to the realized price movement."""
    return outcomes.prediction_outcomes(
        _final(spark, data_dir), _closes(spark, data_dir)
    )


def live_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized AUC, accuracy and Brier score per symbol and model version."""
    return outcomes.live_model_quality(_read_resolved_predictions(spark, data_dir))


def version_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve and AUC for each model version."""
    return outcomes.version_roc_curve(_read_resolved_predictions(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and accuracy at decision thresholds from 5% to 95%."""
    return outcomes.threshold_sweep(_read_resolved_predictions(spark, data_dir))


def band_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed rate of price increases per confidence band and month."""
    return outcomes.band_hit_rates(_read_resolved_predictions(spark, data_dir))


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidate model version with the current version for each symbol."""
    return outcomes.version_comparison(_read_resolved_predictions(spark, data_dir))


def signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and compounded returns for symbols predicted to rise."""
    return outcomes.signal_returns(_read_resolved_predictions(spark, data_dir))


def signal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's streaks of consecutive predictions in the same direction."""
    return outcomes.signal_streaks(_final(spark, data_dir))


def approx_rolling_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model version's realized AUC over a rolling 30-day window, to within 0.005."""
    return sketches.rolling_auc(_read_resolved_predictions(spark, data_dir))


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a probability calibration for each model version."""
    return calibrate(
        Warehouse.scratch(spark), _read_resolved_predictions(spark, data_dir)
    ).read()


def model_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify models whose logged AUC is degrading or repeatedly crosses the minimum AUC threshold."""
    return monitoring.model_quality_drift(
        read_input(spark, data_dir, "ml_model_metrics")
    )


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each watchlist symbol has a current signal and, if not, which data is missing."""
    table_names = (
        "watchlist",
        "raw_prices",
        "ml_predictions_daily",
        "ml_model_metrics",
    )
    return monitoring.signal_coverage(
        *[read_input(spark, data_dir, name) for name in table_names]
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six model features: missing values, range, dispersion and label correlation."""
    return monitoring.feature_profile(read_input(spark, data_dir, "training_features"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift over the last 30 days relative to the rest of the training window."""
    features = read_input(spark, data_dir, "training_features")
    return monitoring.feature_drift(
        prepare_training_rows(features), in_last_days(features)
    )
