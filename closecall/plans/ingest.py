"""Ingest provider data into the raw layer and quarantine anything that can't be loaded."""

import datetime as dt
import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.defaults import NEWS_DAYS_BACK, PRICE_PERIOD
from closecall.functions.times import time_literal, utc_now, to_naive_utc
from closecall.operators.bars import (
    bars_in_period,
    bars_with_responses,
    pack_monthly_responses,
    unparseable_bars,
)
from closecall.operators.responses import (
    FEEDS,
    NEWS,
    PRICES,
    REJECTED_STATUSES,
    Feed,
    published_within,
)
from closecall.operators.selection import Symbols, include_symbols, union_by_name
from closecall.session import cached, materialize, run_concurrently
from closecall.sources.folders import Folder
from closecall.sources.inputs import read_input
from closecall.sources.providers import read_provider_bars, read_response_files
from closecall.sources.tables import Table
from closecall.sources.warehouse import RAW, Warehouse, append_with_audit_timestamp

LandedResponses = Mapping[Feed, DataFrame]


def read_landed(spark: SparkSession, input_dir: str) -> LandedResponses:
    """Read all landed responses for the three feeds."""
    return {feed: read_input(spark, input_dir, feed.landing_table) for feed in FEEDS}


def read_requested(spark: SparkSession, input_dir: str) -> LandedResponses:
    """Read the responses for a regular load: all prices, plus news and earnings for watchlist symbols."""
    watchlist = read_input(spark, input_dir, "watchlist")
    landed = read_landed(spark, input_dir)
    return {
        feed: include_symbols(responses, None if feed is PRICES else watchlist)
        for feed, responses in landed.items()
    }


def rows_to_load(
    feed: Feed, responses: DataFrame, days_back: int = NEWS_DAYS_BACK
) -> DataFrame:
    """Extract raw rows from the responses, dropping articles outside the lookback window."""
    rows = feed.raw_rows(responses)
    return rows.where(published_within(days_back, "load_ts")) if feed is NEWS else rows


def ingest(
    warehouse: Warehouse,
    feed: Feed,
    responses: DataFrame,
    symbols: Symbols = None,
    days_back: int = NEWS_DAYS_BACK,
    batch: str | None = None,
) -> Table:
    """Append the responses' rows to the feed's raw table and quarantine the rejected responses.

    Overlapping responses are not deduplicated. Pass a ``batch`` name to make retries idempotent.
    """
    table = warehouse.table(RAW, feed.raw_table)
    with cached(feed.parsed(include_symbols(responses, symbols))) as parsed:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine(feed.landing_table).append(
                feed.rejected(parsed), batch
            ),
            lambda: table.append(rows_to_load(feed, parsed, days_back), batch),
        )
    return table


def _batch_name(
    job: str, run_time: dt.datetime, input_df: DataFrame, *settings: object
) -> str:
    """Build an idempotency key from the job, run time, settings and an order-independent checksum of the rows."""
    checksum = F.sum(F.xxhash64(*input_df.columns).cast("decimal(38)"))
    fingerprint = repr((*settings, *input_df.agg(F.count("*"), checksum).first()))
    return f"{job}-{run_time:%Y%m%dT%H%M%S.%f}-{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"


def load_response_files(
    warehouse: Warehouse,
    landing_dir: str,
    symbols: Symbols = None,
    run_time: dt.datetime | None = None,
    days_back: int = NEWS_DAYS_BACK,
) -> None:
    """Append the response bodies in ``landing_dir/<feed>/symbol=<symbol>`` to the three raw tables.

    The files have no fetch timestamp, so the run time is used instead. Malformed and empty files are
    quarantined. Reloading the same files with the same run time is a no-op.
    """
    landing, run_time = Folder(warehouse.spark, landing_dir), to_naive_utc(
        run_time or utc_now()
    )
    if not landing.holds():
        raise FileNotFoundError(f"There is no landing folder {landing.path}")

    def load_feed(feed: Feed) -> Table:
        if not landing.holds(feed.name):
            return warehouse.table(RAW, feed.raw_table).create()
        payloads = include_symbols(
            read_response_files(warehouse.spark, landing.path_of(feed.name)), symbols
        )
        null_payload_id = F.lit(None).cast("long").alias("payload_id")
        fetched_at = time_literal(run_time).alias("fetched_at")
        with cached(
            payloads.select(null_payload_id, "symbol", fetched_at, "payload")
        ) as responses:
            batch = _batch_name("files", run_time, responses, days_back)
            return ingest(warehouse, feed, responses, days_back=days_back, batch=batch)

    run_concurrently(warehouse.spark, *[partial(load_feed, feed) for feed in FEEDS])


def extract_prices(
    warehouse: Warehouse,
    bars_path: str,
    symbols: Symbols,
    period: str = PRICE_PERIOD,
    run_time: dt.datetime | None = None,
    file_format: str = "parquet",
) -> Table:
    """Append each symbol's exported bars for the trailing period to the raw price table.

    Retrying with the same run time, period, symbols and bars is a no-op.
    """
    run_time = to_naive_utc(run_time or utc_now())
    bars = include_symbols(
        read_provider_bars(warehouse.spark, bars_path, file_format), symbols
    )
    batch = _batch_name("extract", run_time, bars, period)
    rows = bars_with_responses(
        bars_in_period(bars, period, run_time.date())
    ).withColumns(
        {
            "payload_id": F.lit(None).cast("long"),
            "record_index": F.lit(None).cast("int"),
        }
    )
    table = warehouse.table(RAW, PRICES.raw_table)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine("provider_bars").append(
            unparseable_bars(bars), batch
        ),
        lambda: append_with_audit_timestamp(table, rows, "load_ts", run_time, batch),
    )
    return table


def pack_prices(
    warehouse: Warehouse, bars_path: str, file_format: str = "parquet"
) -> Table:
    """Write a provider's exported bars as price responses, one per symbol and month."""
    bars = read_provider_bars(warehouse.spark, bars_path, file_format)
    return warehouse.table(RAW, "packed_price_payloads").replace(
        pack_monthly_responses(bars)
    )


def audit_landed(warehouse: Warehouse, landed: LandedResponses) -> DataFrame:
    """Return each response's status and record count, and quarantine rejected responses unchanged."""
    is_rejected = F.col("status").isin(*REJECTED_STATUSES)
    audited = union_by_name(feed.audit(responses) for feed, responses in landed.items())
    # Materialize so payloads are parsed once, retaining only the rejected ones for quarantine.
    audit_results = materialize(
        audited.withColumn("payload", F.when(is_rejected, F.col("payload")))
    )
    rejected = (
        audit_results.where(is_rejected)
        .drop("n_records")
        .withColumnRenamed("status", "reason")
    )
    warehouse.quarantine("audited_payloads").replace(rejected)
    return audit_results.select("feed", "payload_id", "symbol", "status", "n_records")
