"""Queries that provide market context for the signals: price moves, news and earnings."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from closecall.operators import events, peers, sketches
from closecall.operators.versions import current_earnings, daily_closes
from closecall.plans import context
from closecall.plans.training import RunSettings
from closecall.queries import RUN_TIME
from closecall.sources.inputs import read_for_parsing, read_input, read_raw_tables
from closecall.sources.warehouse import Warehouse


def explain_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily price moves of 5% or more, with the news and earnings that may explain them."""
    raw = read_raw_tables(spark, data_dir)
    return events.explain_price_moves(daily_closes(raw.prices), raw.news, raw.earnings)


def news_by_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles for each trading day, since the previous trading day and over three calendar days."""
    raw = read_raw_tables(spark, data_dir)
    return events.news_by_trading_day(raw.prices, raw.news)


def earnings_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest earnings surprise as of each trading day, without look-ahead bias."""
    raw = read_raw_tables(spark, data_dir)
    return events.earnings_carry_forward(raw.prices, raw.earnings)


def earnings_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each earnings surprise with its one-bar and five-bar forward returns."""
    raw = read_raw_tables(spark, data_dir)
    return events.earnings_reaction(
        daily_closes(raw.prices), current_earnings(raw.earnings)
    )


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-article sentiment and daily averages per symbol, and return the daily averages."""
    return context.publish_sentiment(
        Warehouse.scratch(spark), read_input(spark, data_dir, "raw_news")
    ).read()


def train_sentiment(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Train a sentiment model on reader-labelled headlines and score the run's month as the holdout set."""
    labels = read_input(spark, data_dir, "headline_labels")
    settings = RunSettings(run_time, context.SENTIMENT_VERSION)
    return context.train_sentiment(
        Warehouse.scratch(spark), labels, run_time.date().replace(day=1), settings
    )


def adjust_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stock splits detected in the stored closes and read back the split-adjusted closes and returns."""
    return context.publish_adjusted_prices(
        Warehouse.scratch(spark), read_input(spark, data_dir, "raw_prices")
    ).read()


def news_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components, linking those that repeatedly appear in the same articles."""
    return peers.news_peer_groups(read_for_parsing(spark, data_dir, "raw_news"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of daily returns across all symbols."""
    return sketches.return_quantiles(read_input(spark, data_dir, "training_features"))


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct article counts in the raw news table."""
    return sketches.distinct_article_counts(
        read_for_parsing(spark, data_dir, "raw_news")
    )


def approx_top_news_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols estimated to account for at least 1% of a month's news."""
    return sketches.top_news_symbols(read_input(spark, data_dir, "raw_news"))
