"""The production models: one class-balanced logistic regression per symbol."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.defaults import (
    FEATURES,
    LABEL,
    LOOKBACK_DAYS,
    MAX_ITERATIONS,
    MIN_ROWS,
    UP_THRESHOLD,
)
from closecall.functions.numeric import sigmoid
from closecall.functions.signals import predicted_label
from closecall.models.dataset import (
    chronological_split,
    fill_features,
    holdout_rows,
    rows_on_latest_date,
    prepare_training_rows,
    training_rows,
)
from closecall.models.logistic import (
    coefficient,
    fit_small_models,
    log_odds,
    parameter_columns,
)
from closecall.operators.metrics import classification_metrics


def split_features(
    features: DataFrame, lookback_days: int = LOOKBACK_DAYS, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Split a feature table into weighted training rows and test rows for each eligible symbol."""
    return chronological_split(prepare_training_rows(features, lookback_days), min_rows)


def fit_models(
    split_df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit one model per key on the training rows of a train/test split."""
    return fit_small_models(
        training_rows(split_df), keys, max_iterations=max_iterations
    )


def attach_models(
    df: DataFrame, models: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Join each row to its model's parameters, dropping rows without a model."""
    return df.join(models.select(*keys, *parameter_columns()), list(keys))


def with_score(df: DataFrame, threshold: float = UP_THRESHOLD) -> DataFrame:
    """Add ``p_up`` and ``pred_label`` to rows that contain imputed features and model parameters."""
    return df.withColumn("p_up", sigmoid(log_odds())).withColumn(
        "pred_label", predicted_label("p_up", threshold)
    )


def score_rows(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = ("symbol",),
    threshold: float = UP_THRESHOLD,
) -> DataFrame:
    """Impute missing features and score the rows that have a model. ``df`` may be a streaming DataFrame."""
    return with_score(attach_models(fill_features(df), models, keys), threshold)


def evaluate_holdout(
    split_df: DataFrame, models: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute each model's metrics on its test rows. Models without test rows are omitted."""
    return classification_metrics(
        score_rows(holdout_rows(split_df), models, keys), keys, LABEL
    )


def train_per_symbol(
    features: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    min_rows: int = MIN_ROWS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a model per eligible symbol and return it with ``n_rows`` and holdout ``auc`` and ``accuracy``.

    ``n_rows`` counts training and test rows. The model is not refitted on the test rows.
    """
    return train_on_split(
        split_features(features, lookback_days, min_rows), max_iterations
    )


def train_on_split(
    split_df: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Train and evaluate models as in ``train_per_symbol``, using an existing train/test split."""
    models = fit_models(split_df, ["symbol", "n_rows"], max_iterations)
    # Include the model in the grouping key so it is fitted only once and models without test rows are kept.
    test_df = holdout_rows(split_df).select("symbol", *FEATURES, LABEL)
    scored = with_score(
        models.withColumn("model", F.struct(*models.columns[1:])).join(
            test_df, "symbol", "left"
        )
    )
    return classification_metrics(scored, ["symbol", "model"], LABEL).select(
        "symbol", "model.*", "auc", "accuracy"
    )


def predict_latest(features: DataFrame, models: DataFrame) -> DataFrame:
    """Return a prediction for each symbol with a model and a row on the latest date, labelled or not."""
    return score_rows(rows_on_latest_date(features), models).select(
        "date", "symbol", "p_up", "pred_label"
    )


def prediction_contributions(features: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each feature's contribution to the log-odds of the latest predictions."""
    contributions = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("feature_value"),
            (F.col(name) * F.col(coefficient(name))).alias("contribution"),
        )
        for name in FEATURES
    ]
    return score_rows(rows_on_latest_date(features), models).select(
        "symbol", F.inline(F.array(*contributions)), "p_up"
    )
