"""Data quality checks and audits of the raw layer."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from closecall.operators import audits, quality
from closecall.operators.versions import daily_closes
from closecall.plans import checks
from closecall.sources.inputs import read_for_parsing, read_input, read_raw_tables
from closecall.sources.warehouse import MART, Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sixteen declared checks on staging and marts, and flag the failures that block training."""
    return checks.check_unpublished(read_raw_tables(spark, data_dir)).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that fail a not-null check, with their load timestamps."""
    return quality.staged_null_rows(read_raw_tables(spark, data_dir))


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in staged prices and the feature mart."""
    raw = read_raw_tables(spark, data_dir)
    return quality.unique_key_failures(raw.prices, raw.earnings)


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid or incomplete bars and return them with a rejection reason."""
    _, quarantine_table = checks.quarantine_invalid_bars(
        Warehouse.scratch(spark), read_input(spark, data_dir, "raw_prices")
    )
    return quarantine_table.read().select("symbol", "ts", "load_ts", "reason")


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load volume and ingestion lag per feed and load date."""
    return audits.feed_freshness(read_raw_tables(spark, data_dir))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revision history of each bar's close across loads and read it back."""
    history = audits.price_revisions(read_input(spark, data_dir, "raw_prices"))
    return (
        Warehouse.scratch(spark).table(MART, "price_revisions").replace(history).read()
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than four calendar days between consecutive closes, which allows for long weekends."""
    return audits.price_gaps(daily_closes(read_input(spark, data_dir, "raw_prices")))


def unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched and unmatched news and earnings records in the exact-date feature joins."""
    return audits.unmatched_events(read_raw_tables(spark, data_dir))


def late_data_impact(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 7, 1)
) -> DataFrame:
    """Return the closes and article counts that late-arriving data has changed since ``cutoff``."""
    raw = read_raw_tables(spark, data_dir)
    return audits.late_data_impact(raw.prices, raw.news, cutoff)


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types in stored news and earnings payloads, including when each first appeared."""
    news = read_for_parsing(spark, data_dir, "raw_news")
    earnings = read_input(spark, data_dir, "raw_earnings")
    return audits.payload_key_census(news, earnings)


def payload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored closes against each bar's raw provider payload."""
    return audits.payload_reconciliation(
        read_for_parsing(spark, data_dir, "raw_prices")
    )
