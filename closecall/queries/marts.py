"""Queries for the staging layer, intermediate transformations, fact tables and feature mart."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.defaults import LABEL
from closecall.functions.times import time_literal
from closecall.operators import facts, features, staging
from closecall.operators.skew import hot_keys
from closecall.plans import publish
from closecall.plans.incremental import IncrementalFeatures
from closecall.session import run_concurrently
from closecall.sources.inputs import read_for_parsing, read_input, read_raw_tables
from closecall.sources.warehouse import Warehouse

INCREMENT_BOUNDS = (dt.datetime(2025, 8, 1), dt.datetime(2025, 9, 1))

HEAVY_NEWS_TRADING = """
    SELECT symbol,
           count(*) AS n_bars,
           count(DISTINCT date) AS n_days,
           max(articles_1d) AS max_articles,
           sum(volume) AS total_volume
    FROM fct_prices_daily
    JOIN fct_news_daily USING (symbol, date)
    WHERE date >= :since AND articles_1d >= :min_articles AND (coalesce(:symbol, '') = '' OR symbol = :symbol)
    GROUP BY symbol
"""


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw bars, converting epoch seconds to a trade timestamp."""
    return staging.stage_prices(read_input(spark, data_dir, "raw_prices"))


def stg_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw articles, dropping the JSON payload and load timestamp."""
    return staging.stage_news(read_input(spark, data_dir, "raw_news"))


def stg_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw earnings records, dropping the JSON payload and load timestamp."""
    return staging.stage_earnings(read_input(spark, data_dir, "raw_earnings"))


def earnings_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged earnings, computing the surprise where the provider's value is missing."""
    return facts.with_surprise(stg_earnings(spark, data_dir))


def _build_enriched_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = read_input(spark, data_dir, "raw_prices")
    return facts.enrich_closes(prices, hot_keys(prices, "symbol"))


def return_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return relative to the previous bar."""
    return _build_enriched_closes(spark, data_dir).select(
        "symbol", "date", "close", "ret_d1"
    )


def return_5d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing five-bar return for each bar."""
    return _build_enriched_closes(spark, data_dir).select(
        "symbol", "date", "close", "ret_5d"
    )


def volatility_20d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute return over a rolling 20-bar window."""
    return _build_enriched_closes(spark, data_dir).select(
        "symbol", "date", "close", "vol_20d"
    )


def next_day_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with whether the next bar closes higher."""
    return features.with_next_day_label(_build_enriched_closes(spark, data_dir)).select(
        "symbol", "date", "close", LABEL
    )


def fct_prices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price fact table with returns and volatility for each bar."""
    return facts.price_fact(read_input(spark, data_dir, "raw_prices"))


def news_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per symbol and publication date."""
    return facts.news_daily_counts(stg_news(spark, data_dir))


def news_rolling_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling article counts over each symbol's last three days with news."""
    return facts.with_rolling_news(news_daily_counts(spark, data_dir)).drop(
        "articles_1d"
    )


def fct_news_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the news fact table with daily and rolling article counts."""
    return facts.news_daily_fact(stg_news(spark, data_dir))


def fct_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the earnings fact table with the earnings surprise for each record."""
    return facts.earnings_fact(read_input(spark, data_dir, "raw_earnings"))


def fct_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the article fact table, with each article's source and URL, and read it back."""
    warehouse = Warehouse.scratch(spark)
    publish.publish_article_fact(
        warehouse, read_for_parsing(spark, data_dir, "raw_news")
    )
    return publish.scan(warehouse, "fct_news")


def _join_to_bars(
    spark: SparkSession, data_dir: str, join: Callable[..., DataFrame], fact: DataFrame
) -> DataFrame:
    prices = read_input(spark, data_dir, "raw_prices")
    hot_symbols = hot_keys(prices, "symbol")
    return join(facts.enrich_closes(prices, hot_symbols), fact, hot_symbols)


def join_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join bars to article counts on symbol and date."""
    joined = _join_to_bars(
        spark, data_dir, features.join_news, fct_news_daily(spark, data_dir)
    )
    return joined.select("symbol", "date", "close", "articles_1d", "articles_3d")


def join_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join bars to earnings surprises on symbol and date, keeping every match."""
    joined = _join_to_bars(
        spark, data_dir, features.join_earnings, fct_earnings(spark, data_dir)
    )
    return joined.select("symbol", "date", "close", "surprise_pct")


def features_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily feature mart from the raw tables and read it back."""
    return publish.publish_features(
        Warehouse.scratch(spark), read_raw_tables(spark, data_dir)
    ).read()


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature mart from the earlier loads, then apply two incremental updates."""
    mart = IncrementalFeatures(Warehouse.scratch(spark))
    raw = read_raw_tables(spark, data_dir)
    # Simple comparisons allow predicate pushdown, so scans can skip row groups from other loads.
    bound_filters = [
        F.col("load_ts") >= time_literal(bound) for bound in INCREMENT_BOUNDS
    ]
    for at_or_after_start, at_or_after_end in zip(
        [F.lit(True), *bound_filters], [*bound_filters, F.lit(False)]
    ):
        mart.apply(raw.where(at_or_after_start & ~at_or_after_end))
    return mart.read()


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten staging and mart relations, then read each back by name and return its counts."""
    warehouse = Warehouse.scratch(spark)
    publish.publish_layers(warehouse, data_dir)
    return publish.relation_counts(warehouse)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged prices from a catalog view over the registered raw price table."""
    warehouse = Warehouse.scratch(spark)
    publish.register_external_tables(warehouse, data_dir, ["raw_prices"])
    publish.publish_views(warehouse, "stg_prices")
    return publish.scan(warehouse, "stg_prices")


def query_marts(
    spark: SparkSession,
    data_dir: str,
    since: dt.date = dt.date(2025, 1, 1),
    min_articles: int = 3,
    symbol: str | None = "",
) -> DataFrame:
    """Summarize trading on days with high news volume, using parameterized SQL over the published fact tables."""
    warehouse = Warehouse.scratch(spark)
    raw = read_raw_tables(spark, data_dir)
    run_concurrently(
        spark,
        lambda: publish.publish_price_fact(
            warehouse, raw.prices, hot_keys(raw.prices, "symbol")
        ),
        lambda: publish.publish_news_fact(warehouse, raw.news),
    )
    return warehouse.query(
        HEAVY_NEWS_TRADING,
        {"since": since, "min_articles": min_articles, "symbol": symbol},
    )
