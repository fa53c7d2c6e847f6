"""ROC AUC estimated from quantile summaries of prediction scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from closecall.functions.columns import ColumnOrName


def auc_from_summaries(summaries: ColumnOrName) -> Column:
    """Compute ROC AUC from an array of ``(outcome, rows, scores)``; return null unless both classes are present.

    Each summary represents ``rows`` predictions, distributed evenly over its ``scores``. Ties count as 0.5.
    """

    def compute_auc(window: pa.StructArray) -> float | None:
        sizes = window.field("scores").value_lengths().to_numpy()
        weights = np.repeat(window.field("rows").to_numpy() / sizes, sizes)
        labels = np.repeat(window.field("outcome").to_numpy(), sizes)
        _, score_ranks = np.unique(
            window.field("scores").flatten().to_numpy(), return_inverse=True
        )
        positives = np.bincount(score_ranks, weights * labels)
        negatives = np.bincount(score_ranks, weights * (1 - labels))
        n_pairs = positives.sum() * negatives.sum()
        return (
            min(
                float(
                    (positives * (negatives.cumsum() - negatives / 2)).sum() / n_pairs
                ),
                1.0,
            )
            if n_pairs
            else None
        )

    @F.arrow_udf("double")
    def auc_udf(windows: pa.Array) -> pa.Array:
        return pa.array(
            [compute_auc(window.values) for window in windows], pa.float64()
        )

    return auc_udf(summaries)
