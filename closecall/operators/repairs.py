"""Incremental recomputation of daily features after new, late or corrected loads.

A *day* is one row per symbol and date, holding that date's deduplicated inputs (``bar``,
``articles_1d``, ``report``) and the features derived from the symbol's time series. Each day also
records the last date whose features depend on its bar or its article count. Deciding whether a
recompute needs a stored day is then a comparison of two dates, however irregular the series.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closecall.defaults import (
    LABEL,
    LONG_RETURN_BARS,
    NEWS_ROLLING_DAYS,
    VOLATILITY_BARS,
)
from closecall.functions.columns import any_of, all_not_null
from closecall.functions.numeric import finite
from closecall.operators.facts import with_price_features, with_rolling_news
from closecall.operators.selection import union_by_name
from closecall.operators.versions import (
    CLOSE_PRECEDENCE,
    EARNINGS_KEY,
    EARNINGS_PRECEDENCE,
    usable_bars,
)
from closecall.schemas import EARNINGS_VALUE_COLUMNS, PERIOD_END

DAYS_SCHEMA = """
    symbol string, date date,
    bar struct<load_ts: timestamp_ntz, ts: bigint, close: double>,
    articles_1d bigint,
    report struct<load_ts: timestamp_ntz, surprise_pct: double, actual_eps: double, consensus_eps: double>,
    ret_d1 double, ret_5d double, vol_20d double, articles_3d bigint,
    next_close double, bar_read_until date, news_read_until date
"""

# The days that have a bar, projected to the feature mart schema.
MART_VIEW = f"""
    SELECT date, symbol, bar.close, ret_d1, ret_5d, vol_20d,
           coalesce(articles_1d, 0) AS articles_1d, coalesce(articles_3d, 0) AS articles_3d,
           coalesce(
               report.surprise_pct, try_divide(report.actual_eps - report.consensus_eps, report.consensus_eps) * 100
           ) AS surprise_pct,
           if(next_close > bar.close, 1, 0) AS {LABEL}, {PERIOD_END}
    FROM {{rows}}
    WHERE bar IS NOT NULL
"""

_DAY_KEY = ("symbol", "date")
_INPUT_COLUMNS = ("bar", "articles_1d", "report")
_LOOKBACK_COLUMNS = ("ret_d1", "ret_5d", "vol_20d", "articles_3d")
_DEPENDENCY_END_COLUMNS = ("bar_read_until", "news_read_until")
_DERIVED_COLUMNS = (*_LOOKBACK_COLUMNS, "next_close", *_DEPENDENCY_END_COLUMNS)


def _max_per_day(days: DataFrame, *columns: str) -> DataFrame:
    """Return the maximum of each column per symbol and date. For every input, this is its current version."""
    return days.groupBy(*_DAY_KEY).agg(*[F.max(name).alias(name) for name in columns])


def changed_days(
    prices: DataFrame,
    article_counts: DataFrame,
    earnings: DataFrame,
    needs_dedup: Column | None,
) -> DataFrame:
    """Convert new raw bars, new raw earnings and updated distinct article counts to daily input rows.

    Symbols matching ``needs_dedup`` are reduced to one row per day, as restated days and hot symbols require.
    The others keep one row per input and are deduplicated in the shuffle by symbol that their windows need anyway.
    """
    valid_earnings = earnings.where(all_not_null(*EARNINGS_KEY)).withColumns(
        {name: finite(name) for name in EARNINGS_VALUE_COLUMNS}
    )
    inputs = [
        usable_bars(prices).select(*_DAY_KEY, F.struct(*CLOSE_PRECEDENCE).alias("bar")),
        article_counts.select(*_DAY_KEY, "articles_1d"),
        valid_earnings.select(
            "symbol",
            F.col("report_date").alias("date"),
            F.struct(*EARNINGS_PRECEDENCE).alias("report"),
        ),
    ]
    days = union_by_name(inputs)
    return (
        days
        if needs_dedup is None
        else union_by_name(
            [
                days.where(~needs_dedup),
                _max_per_day(days.where(needs_dedup), *_INPUT_COLUMNS),
            ]
        )
    )


def build_days(changes: DataFrame) -> DataFrame:
    """Build the mart's daily rows from ``changes`` alone, with no stored history."""
    return _with_derived_columns(
        _max_per_day(changes.repartition("symbol"), *_INPUT_COLUMNS)
    ).select(*_DAY_KEY, *_INPUT_COLUMNS, *_DERIVED_COLUMNS)


def first_change_dates(changes: DataFrame) -> DataFrame:
    """Return each symbol's earliest changed date as ``since``."""
    return changes.groupBy("symbol").agg(F.min("date").alias("since"))


def _is_needed_for_recompute() -> Column:
    return F.greatest("date", *_DEPENDENCY_END_COLUMNS) >= F.col("since")


def prune_stored_days(stored: DataFrame, since: dt.date | None) -> DataFrame:
    """Filter to the stored days that changes on or after ``since`` may need. The predicate lets scans skip old files."""
    return stored.where(
        any_of(
            F.col(name) >= F.lit(since) for name in ("date", *_DEPENDENCY_END_COLUMNS)
        )
    )


def unaffected_days(stored: DataFrame, first_changes: DataFrame) -> DataFrame:
    """Return the stored days that a recompute neither reads nor returns."""
    joined = stored.join(first_changes, "symbol", "left")
    return joined.where(~all_not_null("since") | ~_is_needed_for_recompute()).drop(
        "since"
    )


def recompute_days(
    stored: DataFrame,
    changes: DataFrame,
    first_changes: DataFrame,
    restated: bool = False,
) -> DataFrame:
    """Recompute each changed symbol's days from its first change on, and return them with their lookback rows.

    A changed day keeps the latest version of each input. If ``restated`` is set, the changes instead
    overwrite all of the day's inputs, which may remove its bar. ``differs`` flags the days that are
    new or no longer equal to the stored ones.
    """
    required_days = stored.join(first_changes, "symbol").where(
        _is_needed_for_recompute()
    )
    sources = [
        required_days.select(
            *_DAY_KEY,
            *_INPUT_COLUMNS,
            F.struct(*_INPUT_COLUMNS, *_DERIVED_COLUMNS).alias("was"),
        ),
        changes.withColumn("delivered", F.lit(True)),
    ]
    # Neither source is skewed at this point, so one shuffle by symbol covers the merge and all windows.
    versions = union_by_name(sources).repartition("symbol").groupBy(*_DAY_KEY)
    input_aggs = [
        (F.max_by(name, all_not_null("delivered")) if restated else F.max(name)).alias(
            name
        )
        for name in _INPUT_COLUMNS
    ]
    days = _with_derived_columns(
        versions.agg(
            *input_aggs,
            F.max("was").alias("was"),
            F.max("delivered").alias("delivered"),
        )
    )
    days = days.withColumn(
        "since",
        F.min(F.when(F.col("delivered"), F.col("date"))).over(
            Window.partitionBy("symbol")
        ),
    )

    def update_if_affected(name: str, dependency_end: Column) -> Column:
        return F.when(dependency_end >= F.col("since"), F.col(name)).otherwise(
            F.col("was")[name]
        )

    # Days before the first change were read without their own lookback rows, so keep their stored values.
    updates = {
        name: update_if_affected(name, F.col("date")) for name in _LOOKBACK_COLUMNS
    }
    updates["next_close"] = update_if_affected(
        "next_close", F.greatest("date", "was.bar_read_until")
    )
    updates |= {
        name: update_if_affected(name, F.greatest("date", f"was.{name}"))
        for name in _DEPENDENCY_END_COLUMNS
    }
    has_changed = ~F.struct(*_INPUT_COLUMNS, *_DERIVED_COLUMNS).eqNullSafe(F.col("was"))
    return days.withColumns(updates).select(
        *_DAY_KEY, *_INPUT_COLUMNS, *_DERIVED_COLUMNS, has_changed.alias("differs")
    )


def _with_derived_columns(days: DataFrame) -> DataFrame:
    def build_window(flag: str) -> WindowSpec:
        return Window.partitionBy("symbol", flag).orderBy("date")

    def get_dependency_end(flag: str, end_column: str) -> Column:
        return F.when(F.col(flag), F.coalesce(end_column, F.lit(dt.date.max)))

    days = days.select(
        "*",
        "bar.close",
        all_not_null("bar").alias("has_bar"),
        all_not_null("articles_1d").alias("has_news"),
    )
    days = with_rolling_news(days, series=build_window("has_news"))
    days = days.withColumn(
        "news_read_until",
        F.lead("date", NEWS_ROLLING_DAYS - 1).over(build_window("has_news")),
    )
    max_lookback_bars = max(VOLATILITY_BARS, LONG_RETURN_BARS)
    days = days.withColumn(
        "bar_read_until",
        F.lead("date", max_lookback_bars).over(build_window("has_bar")),
    )
    days = with_price_features(days, build_window("has_bar"))
    # Window functions with the same spec run in one pass only if nothing is computed between them.
    return days.withColumns(
        {
            name: get_dependency_end(flag, name)
            for flag, name in zip(("has_bar", "has_news"), _DEPENDENCY_END_COLUMNS)
        }
    )
