"""Exact classification metrics per group, using counts per distinct score instead of pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.defaults import UP_THRESHOLD
from closecall.operators.series import with_running_aggregates
from closecall.operators.skew import hot_keys
from closecall.session import materialize


def score_counts(scored: DataFrame, keys: Sequence[str], label_col: str) -> DataFrame:
    """Count the rows labelled 1 (``positives``) and 0 (``negatives``) per key and distinct ``p_up``."""
    return scored.groupBy(*keys, "p_up").agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    )


def roc_points(
    scored: DataFrame, keys: Sequence[str], label_col: str, large_groups: bool = False
) -> DataFrame:
    """Return ``score_counts`` with a ``point`` index and cumulative true and false positives by descending score.

    Set ``large_groups`` when a group spans symbols and may be too large for one task.
    """
    counts = score_counts(scored, keys, label_col)
    hot = None
    if large_groups:
        counts = materialize(counts)
        hot = hot_keys(counts, *keys)
    sums = {
        "point": F.lit(1),
        "true_positives": "positives",
        "false_positives": "negatives",
    }
    return with_running_aggregates(counts, keys, [F.desc("p_up")], hot=hot, sums=sums)


def roc_auc() -> Column:
    """Return the AUC aggregate over ``roc_points``. Ties count as half; null unless both classes are present."""
    concordant_pairs = F.col("negatives") * (
        F.col("true_positives") - F.col("positives") / 2
    )
    return F.try_divide(
        F.sum(concordant_pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )


def classification_metrics(
    scored: DataFrame,
    keys: Sequence[str],
    label_col: str,
    threshold: float = UP_THRESHOLD,
    large_groups: bool = False,
) -> DataFrame:
    """Compute ``n_scored``, ``auc``, ``accuracy`` and ``brier`` per key.

    Accuracy is uninformative when only one class is present, so it is null whenever AUC is.
    """
    p_up = F.col("p_up")
    positives = F.col("positives")
    negatives = F.col("negatives")
    n_scored = F.sum(positives + negatives)
    n_correct = F.sum(F.when(p_up >= threshold, positives).otherwise(negatives))
    squared_error = F.sum(positives * (1 - p_up) * (1 - p_up) + negatives * p_up * p_up)
    return (
        roc_points(scored, keys, label_col, large_groups)
        .groupBy(*keys)
        .agg(
            n_scored.alias("n_scored"),
            roc_auc().alias("auc"),
            F.when(roc_auc().isNotNull(), n_correct / n_scored).alias("accuracy"),
            F.try_divide(squared_error, n_scored).alias("brier"),
        )
    )
