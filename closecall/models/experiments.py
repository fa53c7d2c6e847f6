"""Per-symbol model experiments: walk-forward validation, regularization tuning and feed ablation.

Rows are replicated per variant only after they have been shuffled by symbol, so all variants
share one shuffle and are fitted in the same tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecall.defaults import FEATURES, LABEL, MIN_ROWS
from closecall.functions.columns import all_not_null
from closecall.functions.numeric import sigmoid
from closecall.models.dataset import (
    TEST,
    TRAIN,
    holdout_rows,
    with_balanced_weights,
    with_history_position,
)
from closecall.models.logistic import log_odds
from closecall.models.per_symbol import (
    attach_models,
    fit_models,
    evaluate_holdout,
    score_rows,
)
from closecall.operators.metrics import classification_metrics

FOLDS = (6, 7, 8, 9)
LOG10_STRENGTHS = (-2, -1, 0, 1, 2)
FEED_FEATURES = {
    "prices": ("ret_d1", "ret_5d", "vol_20d"),
    "news": ("articles_1d", "articles_3d"),
    "earnings": ("surprise_pct",),
}

_MIN_PROBABILITY = 1e-9
_LOSS_TOLERANCE = 1e-9
_RANKING_DECIMALS = 9


def walk_forward_validation(
    df: DataFrame, folds: Sequence[int] = FOLDS, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Compute AUC and accuracy on expanding-window folds.

    Fold ``k`` trains on the first ``k`` tenths of a symbol's rows and tests on the next tenth.
    """
    keys = ["symbol", "fold"]
    train_end, test_end = (
        F.floor((F.col("fold") + offset) * F.col("n_rows") / 10) for offset in (0, 1)
    )
    folds_df = (
        with_history_position(df, min_rows)
        .withColumn("fold", F.explode(F.lit(list(folds))))
        .where((F.col("position") <= test_end) & (F.col("mixed_from") <= train_end))
        .withColumns(
            {
                "split": F.when(F.col("position") <= train_end, TRAIN).otherwise(TEST),
                "cut": train_end,
            }
        )
    )
    weighted_df = with_balanced_weights(folds_df, keys)
    metrics = evaluate_holdout(
        folds_df, fit_models(weighted_df, [*keys, "cut"]), [*keys, "cut"]
    )
    return metrics.select(
        *keys,
        F.col("cut").alias("n_train"),
        F.col("n_scored").alias("n_test"),
        "auc",
        "accuracy"
    )


def tune_regularization(
    split_df: DataFrame, log10_c_values: Sequence[int] = LOG10_STRENGTHS
) -> DataFrame:
    """Compute holdout log loss for each inverse regularization strength C and flag the best per symbol.

    C is applied by scaling the training weights. Ties are broken in favour of stronger regularization.
    """
    keys = ["symbol", "log10_c"]
    variants = split_df.withColumn("log10_c", F.explode(F.lit(list(log10_c_values))))
    models = fit_models(
        variants.withColumn("weight", F.col("weight") * F.pow(10, "log10_c")), keys
    )
    p_true_class = sigmoid(log_odds() * (2 * F.col(LABEL) - 1))
    losses = (
        attach_models(holdout_rows(variants), models, keys)
        .groupBy(*keys)
        .agg(
            F.avg(-F.log(F.greatest(p_true_class, F.lit(_MIN_PROBABILITY)))).alias(
                "log_loss"
            )
        )
    )
    symbol_window = Window.partitionBy("symbol")
    flagged_df = losses.withColumn(
        "tied",
        F.col("log_loss") <= F.min("log_loss").over(symbol_window) + _LOSS_TOLERANCE,
    )
    best_log10_c = F.min(F.when(F.col("tied"), F.col("log10_c"))).over(symbol_window)
    return flagged_df.select(
        *keys, "log_loss", (F.col("log10_c") == best_log10_c).alias("is_best")
    )


def feed_ablation(
    split_df: DataFrame, feeds: Mapping[str, Sequence[str]] = FEED_FEATURES
) -> DataFrame:
    """Compare the holdout AUC of each symbol's full model against models refitted without each feed.

    A feed is dropped by zeroing its features, which gives them a coefficient of exactly 0.
    """
    keys, baseline = ["symbol", "dropped_feed"], ""
    dropped_feed = F.col("dropped_feed")
    masked_features = {
        name: F.when(
            dropped_feed.isin([feed for feed in feeds if name in feeds[feed]]), 0.0
        ).otherwise(F.col(name))
        for name in FEATURES
    }
    variants = split_df.withColumn(
        "dropped_feed", F.explode(F.lit([baseline, *feeds]))
    ).withColumns(masked_features)
    scored_df = score_rows(holdout_rows(variants), fit_models(variants, keys), keys)
    # Round probabilities so that numerical noise from the solver doesn't break ties.
    metrics = classification_metrics(
        scored_df.withColumn("p_up", F.round("p_up", _RANKING_DECIMALS)), keys, LABEL
    )
    auc_full = F.max(F.when(dropped_feed == baseline, F.col("auc"))).over(
        Window.partitionBy("symbol")
    )
    comparison_df = metrics.select(
        *keys, auc_full.alias("auc_full"), F.col("auc").alias("auc_without")
    )
    return comparison_df.where((dropped_feed != baseline) & all_not_null("auc_full"))
