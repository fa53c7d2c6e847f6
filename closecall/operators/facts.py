"""Price, news and earnings fact tables. All stored rows are included, without deduplication."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closecall.defaults import LONG_RETURN_BARS, NEWS_ROLLING_DAYS, VOLATILITY_BARS
from closecall.functions.columns import ascending
from closecall.functions.documents import top_level_strings
from closecall.functions.numeric import finite, relative_change
from closecall.functions.times import date_of, epoch_to_date
from closecall.operators.series import with_bounded_window
from closecall.operators.skew import hot_keys
from closecall.operators.staging import stage_earnings
from closecall.schemas import BAR_VALUE_COLUMNS

PRICE_FACT_COLUMNS = (
    "symbol",
    "date",
    *BAR_VALUE_COLUMNS,
    "ret_d1",
    "ret_5d",
    "vol_20d",
)

_BAR_ORDER = ("ts", "load_ts", "close", "open", "high", "low", "volume")


def symbol_date_window() -> WindowSpec:
    """Return a per-symbol window ordered by date. Assumes one row per date, which bounds the partition size."""
    return Window.partitionBy("symbol").orderBy(*ascending("date"))


def with_price_features(
    bars: DataFrame,
    series: WindowSpec,
    long_return_bars: int = LONG_RETURN_BARS,
    volatility_bars: int = VOLATILITY_BARS,
) -> DataFrame:
    """Add ``ret_d1``, ``ret_5d``, ``vol_20d`` and ``next_close``, computed over the ordered window ``series``.

    Offsets are in bars, not calendar days. Volatility is the mean absolute one-bar return, not a
    standard deviation, and uses a partial window when fewer bars are available.
    """
    returns = bars.withColumns(
        {
            "ret_d1": relative_change("close", F.lag("close").over(series)),
            "ret_5d": relative_change(
                "close", F.lag("close", long_return_bars).over(series)
            ),
            "next_close": F.lead("close").over(series),
        }
    )
    return returns.withColumn(
        "vol_20d",
        F.avg(F.abs("ret_d1")).over(series.rowsBetween(1 - volatility_bars, 0)),
    )


def enrich_prices(
    raw_prices: DataFrame,
    hot: Column | None,
    long_return_bars: int = LONG_RETURN_BARS,
    volatility_bars: int = VOLATILITY_BARS,
) -> DataFrame:
    """Return every stored bar with its UTC ``date``, price features and the next bar's close.

    Bars with the same timestamp are ordered by load time, then by value. ``close`` is the only required
    value column; the others, if present, are passed through and used as tiebreakers. ``hot`` is the
    result of ``hot_keys`` by symbol; bars deduplicated to one per day have no hot keys.
    """
    value_columns = [name for name in BAR_VALUE_COLUMNS if name in raw_prices.columns]
    bars = raw_prices.select(
        "symbol", "ts", "load_ts", *[finite(name).alias(name) for name in value_columns]
    )
    enriched = with_bounded_window(
        bars,
        ["symbol"],
        ascending(*[name for name in _BAR_ORDER if name in bars.columns]),
        lambda df, series: with_price_features(
            df, series, long_return_bars, volatility_bars
        ),
        hot=hot,
        before=max(long_return_bars, volatility_bars),
        after=1,
    )
    date = epoch_to_date("ts").alias("date")
    return enriched.select(
        "symbol", date, *value_columns, "ret_d1", "ret_5d", "vol_20d", "next_close"
    )


def enrich_closes(raw_prices: DataFrame, hot: Column | None) -> DataFrame:
    """Run ``enrich_prices`` on ``close`` only, to avoid reading or shuffling the other value columns."""
    return enrich_prices(raw_prices.select("symbol", "ts", "load_ts", "close"), hot)


def price_fact(raw_prices: DataFrame) -> DataFrame:
    """Compute returns and volatility for every stored bar. A later bar never changes an earlier row."""
    return enrich_prices(raw_prices, hot_keys(raw_prices, "symbol")).select(
        *PRICE_FACT_COLUMNS
    )


def news_daily_counts(news: DataFrame) -> DataFrame:
    """Count articles per symbol and publication date as ``articles_1d``. Days without news are omitted."""
    return news.groupBy("symbol", date_of("published_at").alias("date")).agg(
        F.count("*").alias("articles_1d")
    )


def with_rolling_news(
    daily_counts: DataFrame,
    news_days: int = NEWS_ROLLING_DAYS,
    series: WindowSpec | None = None,
) -> DataFrame:
    """Add ``articles_3d``, a rolling sum over the last ``news_days`` days with news, regardless of date gaps."""
    rolling_window = (series or symbol_date_window()).rowsBetween(1 - news_days, 0)
    return daily_counts.withColumn(
        "articles_3d", F.sum("articles_1d").over(rolling_window)
    )


def news_daily_fact(news: DataFrame) -> DataFrame:
    """Compute daily and rolling article counts. Null symbols and dates form their own groups."""
    return with_rolling_news(news_daily_counts(news))


def article_fact(raw_news: DataFrame) -> DataFrame:
    """Return every stored article with the source and URL extracted from its JSON payload."""
    parsed = raw_news.withColumn(
        "_link", top_level_strings("raw_payload", "source", "url")
    )
    return parsed.select(
        "published_at", "symbol", "_link.source", "headline", "_link.url"
    )


def surprise_percent() -> Column:
    """Return ``surprise_pct``, falling back to actual minus consensus EPS as a percentage of the signed consensus."""
    eps_diff = F.col("actual_eps") - F.col("consensus_eps")
    return F.coalesce("surprise_pct", F.try_divide(eps_diff, "consensus_eps") * 100)


def with_surprise(earnings: DataFrame) -> DataFrame:
    """Fill null ``surprise_pct`` values where the consensus is nonzero."""
    return earnings.withColumn("surprise_pct", surprise_percent())


def earnings_fact(raw_earnings: DataFrame) -> DataFrame:
    """Return every stored earnings record with its surprise, dated by the end of its fiscal period."""
    return with_surprise(stage_earnings(raw_earnings)).withColumnRenamed(
        "report_date", "date"
    )
