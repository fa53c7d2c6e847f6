"""Align news and earnings with trading days, including events that the exact-date feature joins drop.

These are range and as-of joins. Each side is first aggregated to one row per symbol and date,
regardless of input volume. The sides are then combined into a timeline bounded by the number of dates
and matched with window functions, which avoids join fan-out.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions.columns import all_not_null
from closecall.functions.numeric import finite, relative_change, total
from closecall.functions.times import date_of, epoch_to_date
from closecall.operators.facts import (
    symbol_date_window,
    surprise_percent,
    with_surprise,
)
from closecall.operators.selection import union_by_name
from closecall.operators.versions import EARNINGS_KEY, deduplicate_articles
from closecall.schemas import EARNINGS_VALUE_COLUMNS

LARGE_MOVE = 0.05
MAX_BASE_AGE_DAYS = 7

_DAY_KEY = ("symbol", "date")


def _trading_days(raw_prices: DataFrame) -> DataFrame:
    """Return the symbol and date of every bar that has both, regardless of its prices."""
    bars = raw_prices.select(
        "symbol", epoch_to_date("ts").alias("date"), F.lit(True).alias("traded")
    )
    return bars.where(all_not_null(*_DAY_KEY))


def explain_price_moves(
    closes: DataFrame,
    raw_news: DataFrame,
    raw_earnings: DataFrame,
    min_move: float = LARGE_MOVE,
) -> DataFrame:
    """Find large moves between daily closes and join the news and earnings since the previous close."""
    window = symbol_date_window()
    returns = closes.select(
        *_DAY_KEY,
        F.lag("date").over(window).alias("previous_date"),
        relative_change("close", F.lag("close").over(window)).alias("ret_d1"),
    )
    # A symbol's move intervals don't overlap, so exploding yields at most one row per symbol and calendar day.
    move_days = returns.where(F.abs("ret_d1") >= min_move).withColumn(
        "day",
        F.explode(F.sequence(F.unix_date("previous_date") + 1, F.unix_date("date"))),
    )
    news_days = raw_news.groupBy(
        "symbol", F.unix_date(date_of("published_at")).alias("day")
    ).agg(
        F.count("*").alias("articles"),
        F.max(
            F.when(all_not_null("headline"), F.struct("published_at", "headline"))
        ).alias("latest"),
    )
    report_days = raw_earnings.select(
        "symbol", F.unix_date("report_date").alias("day"), F.lit(True).alias("reported")
    )
    return (
        move_days.join(news_days, ["symbol", "day"], "left")
        .join(report_days.distinct(), ["symbol", "day"], "left")
        .groupBy(*_DAY_KEY, "ret_d1")
        .agg(
            total("articles").alias("n_articles"),
            F.max("latest")["headline"].alias("headline"),
            (F.count("reported") > 0).alias("has_earnings"),
        )
    )


def news_by_trading_day(raw_prices: DataFrame, raw_news: DataFrame) -> DataFrame:
    """For each trading day, count distinct articles since the previous one and over the last three calendar days."""
    articles = deduplicate_articles(raw_news)
    article_dates = articles.select(
        "symbol", date_of("published_at").alias("date"), F.lit(False).alias("traded")
    )
    daily_counts = (
        union_by_name([_trading_days(raw_prices), article_dates])
        .groupBy(*_DAY_KEY)
        .agg(
            F.bool_or("traded").alias("traded"),
            F.count_if(~F.col("traded")).alias("articles"),
        )
        .withColumn("day", F.unix_date("date"))
    )
    window = Window.partitionBy("symbol").orderBy("day")
    running_totals = daily_counts.withColumns(
        {
            "so_far": F.sum("articles").over(window),
            "articles_3_calendar_days": F.sum("articles").over(
                window.rangeBetween(-2, 0)
            ),
        }
    )
    since_last_bar = F.coalesce(
        F.col("so_far") - F.lag("so_far").over(window), "articles"
    )
    return running_totals.where("traded").select(
        *_DAY_KEY,
        since_last_bar.alias("articles_since_last_bar"),
        "articles_3_calendar_days",
    )


def earnings_carry_forward(raw_prices: DataFrame, raw_earnings: DataFrame) -> DataFrame:
    """Forward-fill the latest earnings surprise that was both reported and loaded as of each trading day."""
    records = raw_earnings.where(all_not_null(*EARNINGS_KEY)).withColumns(
        {name: finite(name) for name in EARNINGS_VALUE_COLUMNS}
    )
    record = F.struct(
        "report_date",
        "load_ts",
        "surprise_pct",
        "actual_eps",
        "consensus_eps",
        surprise_percent().alias("surprise"),
    )
    available_date = F.greatest("report_date", date_of("load_ts")).alias("date")
    daily_updates = records.groupBy("symbol", available_date).agg(
        F.max(record).alias("record")
    )
    timeline = union_by_name([_trading_days(raw_prices).distinct(), daily_updates])
    forward_filled = timeline.withColumn(
        "known", F.max("record").over(symbol_date_window())
    ).where("traded")
    return forward_filled.select(
        *_DAY_KEY,
        "known.report_date",
        F.datediff("date", "known.report_date").alias("age_days"),
        F.col("known.surprise").alias("surprise_pct"),
    )


def earnings_reaction(
    closes: DataFrame, earnings: DataFrame, max_base_age_days: int = MAX_BASE_AGE_DAYS
) -> DataFrame:
    """Compute the one- and five-bar returns from the last close before each current earnings record."""
    reports = with_surprise(earnings).select(
        *EARNINGS_KEY, "surprise_pct", F.col("report_date").alias("date")
    )
    timeline = union_by_name(
        [reports, closes.select(*_DAY_KEY, "close", F.col("date").alias("traded"))]
    )
    # Sort each report before the same day's close so its base close comes from a strictly earlier date.
    window = Window.partitionBy("symbol").orderBy("date", F.asc_nulls_first("close"))
    base_close = F.last("close", ignorenulls=True).over(window)
    returns = [
        relative_change(
            F.expr(f"lead(close, {horizon}) IGNORE NULLS").over(window), base_close
        ).alias(f"ret_{horizon}")
        for horizon in (1, 5)
    ]
    base_date = F.last("traded", ignorenulls=True).over(window).alias("base_date")
    reactions = timeline.select(*EARNINGS_KEY, "surprise_pct", base_date, *returns)
    return reactions.where(F.datediff("report_date", "base_date") <= max_base_age_days)
