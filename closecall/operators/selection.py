"""Row selection: symbol and date filters, the maximum row per key and the top N per key."""

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions.times import utc_now
from closecall.schemas import PERIOD_END

# A DataFrame with a symbol column, an iterable of symbols, or None for all symbols.
Symbols = DataFrame | Iterable[str] | None


def include_symbols(rows: DataFrame, symbols: Symbols) -> DataFrame:
    """Keep the rows whose symbol exactly matches one of ``symbols``."""
    if symbols is None:
        return rows
    if isinstance(symbols, DataFrame):
        return rows.join(symbols.select("symbol"), "symbol", "left_semi").select(
            rows.columns
        )
    return rows.where(
        F.col("symbol").isin([symbols] if isinstance(symbols, str) else list(symbols))
    )


def exclude_symbols(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Drop the rows whose symbol is in ``symbols``; the complement of ``include_symbols``."""
    return rows.join(symbols.select("symbol"), "symbol", "left_anti").select(
        rows.columns
    )


def filter_symbol(rows: DataFrame, symbol: str | None = None) -> DataFrame:
    """Return one symbol's rows, or all rows if the symbol is None or empty."""
    return rows.where(F.col("symbol") == symbol) if symbol else rows


def on_or_after(rows: DataFrame, time_column: str, start_date: Column) -> Column:
    """Build a predicate for ``time_column`` on or after ``start_date`` that also prunes earlier partitions."""
    in_range = F.col(time_column) >= start_date.cast(rows.schema[time_column].dataType)
    return (
        in_range & (F.col(PERIOD_END) >= start_date)
        if PERIOD_END in rows.columns
        else in_range
    )


def filter_recent(
    rows: DataFrame, time_column: str, days: int, today: dt.date | None = None
) -> DataFrame:
    """Keep the rows from midnight ``days`` days ago onward, with no upper bound."""
    start_date = (today or utc_now().date()) - dt.timedelta(days=days)
    return rows.where(on_or_after(rows, time_column, F.lit(start_date)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_columns`` for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result never depends on row order. Partial aggregation
    reduces each task's rows before the shuffle, however skewed the keys are.
    """
    tie_breakers = [
        name for name in rows.columns if name not in (*keys, *order_columns)
    ]
    max_rows = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_columns, *tie_breakers)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(rows.columns)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, or overall if ``keys`` is empty, numbered from 1 as ``place``.

    In both cases each task applies the limit locally before the shuffle. With keys, Spark only does
    so for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    if not keys:
        rows = rows.orderBy(*order).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= limit)
