"""Queries that ingest provider data into the raw layer and keep it up to date."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.functions.times import date_of
from closecall.operators.audits import raw_events
from closecall.operators.bars import PACKED_SCHEMA
from closecall.operators.responses import EARNINGS, FEEDS, NEWS, PRICES, Feed
from closecall.operators.selection import Symbols, union_by_name
from closecall.plans import ingest, nightly
from closecall.plans.resumable import resume_load
from closecall.plans.upsert import UpsertTable
from closecall.queries import RUN_TIME
from closecall.schemas import (
    BAR_VALUE_COLUMNS,
    EARNINGS_VALUE_COLUMNS,
    RAW_TABLE_NAMES,
    RawTables,
)
from closecall.sources import providers, warehouse
from closecall.sources.inputs import input_path, read_for_parsing, read_input
from closecall.sources.warehouse import RAW, Warehouse


def scan_price_history(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Return the last month of provider bars for each watchlist symbol."""
    watchlist = read_input(spark, data_dir, "watchlist")
    bars = providers.scan_price_history(
        spark, input_path(data_dir, "provider_bars"), watchlist, today=run_time.date()
    )
    return bars.select("symbol", "local_date", "ts", *BAR_VALUE_COLUMNS)


def scan_news(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Return the last 30 days of landed articles for each watchlist symbol."""
    path = input_path(data_dir, NEWS.landing_table)
    watchlist = read_input(spark, data_dir, "watchlist")
    articles = providers.scan_news(spark, path, watchlist, today=run_time.date())
    return articles.select(
        "payload_id", "record_index", "symbol", "published_at", "headline"
    )


def scan_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed earnings records for each watchlist symbol."""
    path = input_path(data_dir, EARNINGS.landing_table)
    watchlist = read_input(spark, data_dir, "watchlist")
    records = providers.scan_earnings(spark, path, watchlist)
    return records.select(
        "payload_id", "record_index", "symbol", "report_date", *EARNINGS_VALUE_COLUMNS
    )


def extract_prices(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Load the last month of provider bars for each watchlist symbol into the raw price table."""
    path = input_path(data_dir, "provider_bars")
    watchlist = read_input(spark, data_dir, "watchlist")
    table = ingest.extract_prices(
        Warehouse.scratch(spark), path, watchlist, run_time=run_time
    )
    return table.read().select("symbol", "ts", *BAR_VALUE_COLUMNS, "load_ts")


def pack_price_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize provider bars into one JSON price response per symbol and month."""
    payloads = ingest.pack_prices(
        Warehouse.scratch(spark), input_path(data_dir, "provider_bars")
    ).read()
    return payloads.select(
        "symbol", "month", F.inline(F.array(F.from_json("payload", PACKED_SCHEMA)))
    )


def _ingest(
    spark: SparkSession, data_dir: str, feed: Feed, symbols: Symbols, *columns: str
) -> DataFrame:
    responses = read_for_parsing(spark, data_dir, feed.landing_table)
    table = ingest.ingest(Warehouse.scratch(spark), feed, responses, symbols)
    return table.read().select(
        "payload_id", "record_index", "symbol", *columns, "load_ts"
    )


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bars from all landed price responses."""
    return _ingest(spark, data_dir, PRICES, None, "ts", *BAR_VALUE_COLUMNS)


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the last 30 days of articles for each watchlist symbol from the landed responses."""
    watchlist = read_input(spark, data_dir, "watchlist")
    return _ingest(
        spark, data_dir, NEWS, watchlist, "published_at", "headline", "sentiment"
    )


def ingest_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quarterly earnings records for each watchlist symbol from the landed responses."""
    return _ingest(
        spark,
        data_dir,
        EARNINGS,
        read_input(spark, data_dir, "watchlist"),
        "report_date",
        *EARNINGS_VALUE_COLUMNS
    )


def append_audited(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Append all landed earnings records to the raw table, using the run time as the audit timestamp."""
    target = Warehouse.scratch(spark)
    nightly.import_history(target, data_dir, [EARNINGS.raw_table])
    records = EARNINGS.raw_rows(read_input(spark, data_dir, EARNINGS.landing_table))
    table = warehouse.append_with_audit_timestamp(
        target.table(RAW, EARNINGS.raw_table), records, "load_ts", run_time
    )
    return table.read().select(
        "symbol", "report_date", *EARNINGS_VALUE_COLUMNS, "load_ts"
    )


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and record count of each landed response."""
    return ingest.audit_landed(
        Warehouse.scratch(spark), ingest.read_landed(spark, data_dir)
    )


def full_refresh(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Overwrite the raw tables with one nightly batch and return row counts and date ranges per table and symbol."""
    target = Warehouse.scratch(spark)
    nightly.import_history(target, data_dir, RAW_TABLE_NAMES)
    nightly.full_refresh(target, data_dir, run_time.date())
    events = raw_events(
        RawTables(*[target.scan(RAW, name) for name in RAW_TABLE_NAMES])
    )
    return events.groupBy(
        F.concat(F.lit("raw_"), "feed").alias("table_name"), "symbol"
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def resume_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a partial load, resume it and rerun it as a no-op, then count the loaded responses and rows."""
    target = Warehouse.scratch(spark)
    requested = ingest.read_requested(spark, data_dir)
    for max_nights in (1, None, None):
        resume_load(target, requested, max_nights)
    loaded_rows = union_by_name(
        target.scan(RAW, feed.raw_table).select(
            F.lit(feed.name).alias("feed"), "symbol", "load_ts", "payload_id"
        )
        for feed in FEEDS
    )
    return loaded_rows.groupBy(
        "feed", "symbol", date_of("load_ts").alias("load_date")
    ).agg(
        F.count_distinct("payload_id").alias("n_responses"),
        F.count("*").alias("n_rows"),
    )


def _upsert(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    table = UpsertTable(Warehouse.scratch(spark), feed)
    table.merge_rows(read_input(spark, data_dir, feed.raw_table), "history")
    table.merge_responses(
        read_for_parsing(spark, data_dir, feed.landing_table), "landed"
    )
    return table.read()


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed price responses, replacing stored bars with their corrections."""
    return _upsert(spark, data_dir, PRICES)


def upsert_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed news responses into the stored articles, removing duplicates."""
    return _upsert(spark, data_dir, NEWS).drop("raw_payload")


def upsert_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed earnings responses, replacing stored records with their restatements."""
    return _upsert(spark, data_dir, EARNINGS)
