"""Stock split detection and adjustment for unadjusted closing prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.defaults import LONG_RETURN_BARS
from closecall.functions.columns import all_of
from closecall.functions.numeric import finite, relative_change
from closecall.operators.facts import symbol_date_window

MAX_GAP_DAYS = 30
RATIO_TOLERANCE = 0.1
PERSISTENT_STEP_RATIO = 1.5


def with_split_ratio(closes: DataFrame) -> DataFrame:
    """Add ``split_ratio`` to daily closes: k after a k-for-1 split, 1 / k after a reverse split, else 1.

    A split is a change from a recent close by a near-integer factor. The change must also persist between
    the two closes before it and the two after it, so that one bad tick isn't detected as two splits.
    """
    window = symbol_date_window()
    close = F.col("close")
    prev_close, second_prev_close, next_close = (
        F.lag("close", offset).over(window) for offset in (1, 2, -1)
    )
    is_price_drop = close < prev_close

    def get_step_ratio(earlier: Column, later: Column) -> Column:
        return F.when(is_price_drop, earlier / later).otherwise(later / earlier)

    ratio = finite(get_step_ratio(prev_close, close))
    rounded_ratio = ratio + 0.5 - (ratio + 0.5) % 1
    step_ratios = [
        get_step_ratio(earlier, later)
        for earlier in (prev_close, second_prev_close)
        for later in (close, next_close)
    ]
    is_split = (
        (F.datediff("date", F.lag("date").over(window)) <= MAX_GAP_DAYS)
        & (rounded_ratio >= 2)
        & (F.abs(ratio - rounded_ratio) <= RATIO_TOLERANCE * rounded_ratio)
        & all_of(
            F.coalesce(step_ratio > PERSISTENT_STEP_RATIO, F.lit(True))
            for step_ratio in step_ratios
        )
    )
    return closes.withColumn(
        "split_ratio",
        F.when(
            is_split, F.when(is_price_drop, rounded_ratio).otherwise(1 / rounded_ratio)
        ).otherwise(1.0),
    )


def adjust_for_splits(closes: DataFrame) -> DataFrame:
    """Return daily closes with ``split_ratio``, and prices and returns adjusted to each symbol's latest share basis."""
    later_dates_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjusted_close = F.try_divide(
        "close",
        F.coalesce(F.product("split_ratio").over(later_dates_window), F.lit(1.0)),
    )
    returns = {
        name: relative_change(
            "adj_close", F.lag("adj_close", n_bars).over(symbol_date_window())
        )
        for name, n_bars in (("adj_ret_d1", 1), ("adj_ret_5d", LONG_RETURN_BARS))
    }
    closes_with_ratio = with_split_ratio(closes.select("symbol", "date", "close"))
    return closes_with_ratio.withColumn("adj_close", adjusted_close).withColumns(
        returns
    )


def extract_splits(adjusted_closes: DataFrame) -> DataFrame:
    """Return the ``symbol``, ``date`` and ``ratio`` of each split."""
    return adjusted_closes.where(F.col("split_ratio") != 1).select(
        "symbol", "date", F.col("split_ratio").alias("ratio")
    )
