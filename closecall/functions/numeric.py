"""Numeric expressions that treat null and non-finite values alike and never raise."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecall.functions.columns import ColumnOrName, as_column


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark would otherwise treat NaN as greater than every number."""
    return F.nanvl(value, F.lit(None))


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``value / base - 1``, or null if either is null or the base is zero."""
    return F.try_divide(value, base) - 1


def round_for_display(value: ColumnOrName) -> Column:
    """Round to two decimals by scaling in double precision and rounding half to even, matching NumPy and pandas."""
    return F.rint(as_column(value) * 100) / 100


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-as_column(log_odds)))


def total(value: ColumnOrName) -> Column:
    """Sum ``value`` over a group, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are no non-null values."""
    return total(F.when(condition, as_column(value)))
