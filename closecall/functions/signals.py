"""Expressions that convert a probability to a predicted label, a confidence band or a percentage."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecall.defaults import MIN_AUC, MODERATE_FROM, STRONG_FROM, UP_THRESHOLD
from closecall.functions.columns import ColumnOrName
from closecall.functions.numeric import nan_to_null, round_for_display

NO_CONFIDENCE = "—"


def predicted_label(
    p_up: ColumnOrName = "p_up", threshold: float = UP_THRESHOLD
) -> Column:
    """Return 1 if the probability is at least the threshold, 0 if it is below, and null if it is missing."""
    return (nan_to_null(p_up) >= threshold).cast("int")


def confidence_band(p_up: ColumnOrName = "p_up") -> Column:
    """Classify ``p_up`` as STRONG, MODERATE or WEAK. The scale is one-sided, so a confident down prediction is WEAK."""
    p_up = nan_to_null(p_up)
    return (
        F.when(p_up.isNull(), NO_CONFIDENCE)
        .when(p_up >= STRONG_FROM, "STRONG")
        .when(p_up >= MODERATE_FROM, "MODERATE")
        .otherwise("WEAK")
    )


def as_percent(p_up: ColumnOrName = "p_up") -> Column:
    """Convert a probability to a percentage rounded to two decimals."""
    return round_for_display(nan_to_null(p_up) * 100)


def meets_min_auc(auc: ColumnOrName = "auc", min_auc: float = MIN_AUC) -> Column:
    """Check whether a model's AUC is at least ``min_auc``. A missing AUC is treated as 0."""
    return F.coalesce(nan_to_null(auc), F.lit(0.0)) >= min_auc
