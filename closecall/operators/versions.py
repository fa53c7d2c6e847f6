"""Deduplicate repeated loads by selecting the current version of each bar, article or record.

Every rule is a min or max over whole rows. Applying a rule to its own output plus new rows equals
applying it once to all rows, so merges built on these rules are idempotent and order-independent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions.columns import all_not_null
from closecall.functions.numeric import finite, nan_to_null
from closecall.functions.times import epoch_to_date
from closecall.operators.selection import max_row_per_key, union_by_name
from closecall.schemas import BAR_VALUE_COLUMNS, EARNINGS_VALUE_COLUMNS, RawTables

BAR_KEY = ("symbol", "ts")
ARTICLE_KEY = ("symbol", "published_at", "headline")
EARNINGS_KEY = ("symbol", "report_date")
PREDICTION_KEY = ("symbol", "date", "model_version")

# Ordering columns for deduplication: the version that sorts highest is kept.
BAR_PRECEDENCE = ("load_ts", "close", "open", "high", "low", "volume")
CLOSE_PRECEDENCE = ("load_ts", "ts", "close")
EARNINGS_PRECEDENCE = ("load_ts", "surprise_pct", "actual_eps", "consensus_eps")


def make_merge_function(
    deduplicate: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a function that merges updates into existing rows using one of the deduplication rules below."""
    return lambda existing, updates: deduplicate(
        existing.unionByName(updates.select(existing.columns))
    )


def rows_with_null_key(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return rows with a null key column, naming the first such column in ``reason``."""
    reason = F.coalesce(
        *[F.when(F.col(name).isNull(), f"missing_{name}") for name in key_columns]
    )
    return df.where(~all_not_null(*key_columns)).withColumn("reason", reason)


def current_bars(prices: DataFrame) -> DataFrame:
    """Return the most recently loaded bar per symbol and timestamp, without mixing values across versions."""
    valid_prices = prices.where(all_not_null(*BAR_KEY))
    bars = valid_prices.select(
        *BAR_KEY,
        *[nan_to_null(name).alias(name) for name in BAR_VALUE_COLUMNS],
        "load_ts",
    )
    return max_row_per_key(bars, BAR_KEY, BAR_PRECEDENCE)


def _has_valid_close() -> Column:
    return all_not_null("symbol", epoch_to_date("ts"), finite("close")) & (
        F.col("close") > 0
    )


def usable_bars(prices: DataFrame) -> DataFrame:
    """Keep rows with a symbol, a timestamp and a finite, positive close, and add their UTC ``date``."""
    return prices.where(_has_valid_close()).withColumn("date", epoch_to_date("ts"))


def unusable_bars(prices: DataFrame) -> DataFrame:
    """Return the rows that ``usable_bars`` filters out, with a ``reason`` column."""
    reason = (
        F.when(F.col("symbol").isNull(), "missing_symbol")
        .when(epoch_to_date("ts").isNull(), "missing_ts")
        .otherwise("unusable_close")
    )
    return prices.where(~_has_valid_close()).withColumn("reason", reason)


def daily_closes(prices: DataFrame, *carried: str) -> DataFrame:
    """Return the most recently loaded usable bar per symbol and UTC date."""
    bars = usable_bars(prices).select(
        "symbol", "date", "ts", "close", "load_ts", *carried
    )
    return max_row_per_key(bars, ["symbol", "date"], CLOSE_PRECEDENCE)


def deduplicate_articles(news: DataFrame) -> DataFrame:
    """Return distinct articles with a symbol and publication time. An edited headline counts as a new article."""
    return (
        news.where(all_not_null("symbol", "published_at"))
        .select(*ARTICLE_KEY)
        .distinct()
    )


def unseen_articles(news: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of ``deduplicate_articles(news)`` that are not in ``existing``."""
    combined = union_by_name(
        [
            existing.select(*ARTICLE_KEY, F.lit(1).alias("known")),
            news.select(*ARTICLE_KEY),
        ]
    )
    grouped = combined.where(all_not_null("symbol", "published_at")).groupBy(
        *ARTICLE_KEY
    )
    return (
        grouped.agg(F.count("known").alias("known"))
        .where(F.col("known") == 0)
        .drop("known")
    )


def article_sightings(news: DataFrame) -> DataFrame:
    """Project raw articles with a symbol and publication time to the input schema of ``current_articles``."""
    load_ts_columns = [
        F.col("load_ts").alias(name) for name in ("first_load_ts", "last_load_ts")
    ]
    return news.where(all_not_null("symbol", "published_at")).select(
        *ARTICLE_KEY, *load_ts_columns, "raw_payload"
    )


def current_articles(sightings: DataFrame) -> DataFrame:
    """Return one row per article with its first and last load timestamps and latest JSON payload."""
    latest = F.max(F.struct("last_load_ts", "raw_payload"))
    return sightings.groupBy(*ARTICLE_KEY).agg(
        F.min("first_load_ts").alias("first_load_ts"),
        F.max("last_load_ts").alias("last_load_ts"),
        latest["raw_payload"].alias("raw_payload"),
    )


def current_earnings(
    earnings: DataFrame, clean: Callable[[str], Column] = finite
) -> DataFrame:
    """Apply ``clean`` to the value columns and return the most recently loaded record per symbol and period."""
    valid_earnings = earnings.where(all_not_null(*EARNINGS_KEY))
    records = valid_earnings.select(
        *EARNINGS_KEY,
        *[clean(name).alias(name) for name in EARNINGS_VALUE_COLUMNS],
        "load_ts",
    )
    return max_row_per_key(records, EARNINGS_KEY, EARNINGS_PRECEDENCE)


def deduplicate_raw_tables(raw: RawTables) -> RawTables:
    """Deduplicate each symbol's raw rows to one bar per day, one row per article and one earnings record per period."""
    bars = daily_closes(raw.prices, "open", "high", "low", "volume")
    return RawTables(
        bars, deduplicate_articles(raw.news), current_earnings(raw.earnings)
    )


def final_predictions(predictions: DataFrame) -> DataFrame:
    """Return the last logged prediction with ``p_up`` in [0, 1] per symbol, date and model version."""
    valid_predictions = predictions.where(F.col("p_up").between(0, 1)).select(
        *PREDICTION_KEY, "p_up", "inserted_at"
    )
    return max_row_per_key(valid_predictions, PREDICTION_KEY, ["inserted_at", "p_up"])


def newest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the full log row served as each symbol's latest prediction."""
    cleaned = predictions.withColumn("p_up", nan_to_null("p_up"))
    return max_row_per_key(
        cleaned,
        ["symbol"],
        ["date", "inserted_at", "model_version", "p_up", "pred_label"],
    )
