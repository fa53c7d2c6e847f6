"""The daily feature mart: price bars joined with same-day news and earnings, plus the label."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from closecall.defaults import LABEL
from closecall.functions.columns import ascending, all_not_null
from closecall.operators.facts import earnings_fact, enrich_closes, news_daily_fact
from closecall.operators.selection import union_by_name
from closecall.operators.series import with_bounded_window
from closecall.operators.skew import hot_keys, salted_left_join
from closecall.schemas import FEATURE_MART, RawTables

_DAY_KEY = ["symbol", "date"]
_COUNTS = ["articles_1d", "articles_3d"]

# Each earnings record joins to every bar on its date, so far fewer records make a symbol a hot key.
_RECORD_WEIGHT = 250


def _join_on_symbol_date(
    bars: DataFrame, days: DataFrame, hot: Column | None
) -> DataFrame:
    """Left join on symbol and date, salting the ``hot`` symbols that are skewed on either side.

    With no hot keys, each symbol's ``days`` are collected into a map bounded by the number of dates.
    Joining on symbol alone reuses the bars' window partitioning; joining on both keys would reshuffle them.
    """
    if hot is not None:
        return salted_left_join(bars, days, _DAY_KEY, hot)
    values = F.struct(*days.drop(*_DAY_KEY).columns)
    by_day = (
        days.where(all_not_null(*_DAY_KEY))
        .groupBy(*_DAY_KEY)
        .agg(F.collect_list(values).alias("rows"))
    )
    date_map = F.map_from_entries(F.collect_list(F.struct("date", "rows")))
    joined = bars.join(
        by_day.groupBy("symbol").agg(date_map.alias("_days")), "symbol", "left"
    )
    return joined.select(
        *bars.columns, F.inline_outer(F.try_element_at("_days", "date"))
    )


def join_news(bars: DataFrame, news_daily: DataFrame, hot: Column | None) -> DataFrame:
    """Join article counts to bars on symbol and exact date. Both counts are 0 on dates without news."""
    return _join_on_symbol_date(
        bars, news_daily.select(*_DAY_KEY, *_COUNTS), hot
    ).fillna(0, _COUNTS)


def join_earnings(
    bars: DataFrame, earnings: DataFrame, hot: Column | None
) -> DataFrame:
    """Join earnings surprises to enriched bars on symbol and exact date, without forward filling.

    A bar with several earnings records fans out to one row per record, ordered by surprise. ``next_close``
    is still the close of the following row, so it equals the bar's own close in all but the last row.
    """

    def flag_repeated_dates(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "_followed", F.lead("date").over(window).eqNullSafe(F.col("date"))
        )

    reports = earnings.where(all_not_null(*_DAY_KEY)).select(*_DAY_KEY, "surprise_pct")
    earnings_hot = hot_keys(reports, "symbol", weight=_RECORD_WEIGHT)
    order = ascending("date", "surprise_pct")
    reports = with_bounded_window(
        reports, ["symbol"], order, flag_repeated_dates, hot=earnings_hot, after=1
    )
    if earnings_hot is not None:
        hot = earnings_hot if hot is None else hot | earnings_hot
    next_close = F.when(F.col("_followed"), F.col("close")).otherwise(
        F.col("next_close")
    )
    return (
        _join_on_symbol_date(bars, reports, hot)
        .withColumn("next_close", next_close)
        .drop("_followed")
    )


def with_next_day_label(rows: DataFrame) -> DataFrame:
    """Label a row 1 if ``next_close`` is strictly greater than ``close``, else 0.

    A symbol's last row is therefore 0 although its outcome is not known yet.
    """
    return rows.withColumn(
        LABEL, F.when(F.col("next_close") > F.col("close"), 1).otherwise(0)
    )


def _build_feature_mart(raw: RawTables, hot: Column | None) -> DataFrame:
    bars = join_news(enrich_closes(raw.prices, hot), news_daily_fact(raw.news), hot)
    return with_next_day_label(
        join_earnings(bars, earnings_fact(raw.earnings), hot)
    ).select(FEATURE_MART.names)


def assemble_features(raw: RawTables, hot: Column | None) -> DataFrame:
    """Build the feature mart from raw tables, splitting and salting only the given ``hot`` symbols."""
    if hot is None:
        return _build_feature_mart(raw, None)
    return union_by_name(
        [
            _build_feature_mart(raw.where(~hot), None),
            _build_feature_mart(raw.where(hot), F.lit(True)),
        ]
    )


def daily_features(raw: RawTables) -> DataFrame:
    """Build the feature mart from raw tables. Duplicates are kept so that quality checks can detect them."""
    return assemble_features(raw, hot_keys(raw.prices, "symbol"))
