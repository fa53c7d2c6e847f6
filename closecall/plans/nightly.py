"""End-to-end pipelines from landed responses or stored history to served signals."""

import datetime as dt
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from closecall.functions.times import on_date, to_naive_utc
from closecall.operators.quality import symbols_failing_mart_checks
from closecall.operators.responses import FEEDS, Feed
from closecall.operators.selection import (
    exclude_symbols,
    include_symbols,
    union_by_name,
)
from closecall.operators.versions import (
    EARNINGS_KEY,
    deduplicate_raw_tables,
    rows_with_null_key,
    unusable_bars,
)
from closecall.plans import publish
from closecall.plans.checks import check_published
from closecall.plans.incremental import IncrementalFeatures
from closecall.plans.ingest import (
    LandedResponses,
    read_landed,
    read_requested,
    rows_to_load,
)
from closecall.plans.training import RunSettings, train_and_predict
from closecall.plans.upsert import UpsertTable
from closecall.schemas import RAW_TABLE_NAMES, RawTables
from closecall.session import cached, measured, materialize, run_concurrently
from closecall.sources.inputs import read_input, read_raw_tables
from closecall.sources.tables import Table
from closecall.sources.warehouse import CURRENT, MART, RAW, Warehouse

# Model logs and tables derived only from them, followed by the prefixes of other tables a full refresh preserves.
_LOG_TABLES = (
    *publish.LOG_NAMES,
    "ml_backfills",
    "newest_predictions",
    "newest_metrics",
    "signals",
    "final_predictions",
)
_RECORD_TABLE_PREFIXES = ("ml_", "claimed_", "quarantined_")


def import_history(warehouse: Warehouse, data_dir: str, names: Iterable[str]) -> None:
    """Copy raw tables or model logs from a data directory into the warehouse. Each is imported only once."""

    def copy_table(name: str) -> None:
        warehouse.table(publish.layer_of(name), name).append(
            read_input(warehouse.spark, data_dir, name), "history"
        )

    run_concurrently(warehouse.spark, *[partial(copy_table, name) for name in names])


def _replace_raw_table(warehouse: Warehouse, feed: Feed, rows: DataFrame) -> None:
    warehouse.table(RAW, feed.raw_table).replace(rows)


def _replace_quarantine(warehouse: Warehouse, feed: Feed, responses: DataFrame) -> None:
    warehouse.quarantine(feed.landing_table).replace(feed.rejected(responses))


def _check_train_and_serve(
    warehouse: Warehouse, features: Table, run: RunSettings
) -> DataFrame:
    check_published(warehouse, [MART]).enforce()
    train_and_predict(warehouse, features.read(with_periods=True), run)
    return publish.publish_serving_views(warehouse)


def full_refresh(
    warehouse: Warehouse, input_dir: str, night: dt.date, reset_logs: bool = False
) -> None:
    """Overwrite the raw tables with the responses fetched on ``night`` and refresh all downstream tables.

    The published layers are rebuilt. Every other derived table is truncated and its checkpoint state
    cleared, so that its own job repopulates it. The model logs can't be restored by reloading, so they
    are truncated only if ``reset_logs`` is set.
    """

    def reload_feed(feed: Feed, responses: DataFrame) -> None:
        with cached(
            feed.parsed(responses.where(on_date("fetched_at", night)))
        ) as parsed:
            _replace_raw_table(warehouse, feed, rows_to_load(feed, parsed))
            _replace_quarantine(warehouse, feed, parsed)

    requested = read_requested(warehouse.spark, input_dir)
    run_concurrently(
        warehouse.spark,
        *[
            partial(reload_feed, feed, responses)
            for feed, responses in requested.items()
        ],
    )
    rebuilt_tables = (*RAW_TABLE_NAMES, *publish.TRANSFORMED_RELATIONS, "fct_news")
    for folder, name, table in warehouse.stored_tables():
        if name in _LOG_TABLES:
            should_reset = reset_logs
        else:
            should_reset = folder == CURRENT or not (
                name in rebuilt_tables or name.startswith(_RECORD_TABLE_PREFIXES)
            )
        if should_reset:
            table.reset()
    run_concurrently(
        warehouse.spark,
        lambda: publish.publish_layers(warehouse),
        lambda: publish.publish_article_fact(
            warehouse, warehouse.table(RAW, "raw_news").read()
        ),
    )


def daily_signals(warehouse: Warehouse, input_dir: str, run: RunSettings) -> DataFrame:
    """Run the nightly pipeline: load each watchlist symbol's latest responses, build, validate, train and serve.

    Symbols whose data would fail a mart check are quarantined so they don't block signals for the
    other symbols. Any remaining failure raises ``QualityError`` before training.
    """
    spark = warehouse.spark
    watchlist = read_input(spark, input_dir, "watchlist")
    landed = read_landed(spark, input_dir)

    # Parse each payload once and flatten each selected payload once; downstream steps reuse both results.
    def prepare_feed(feed: Feed) -> DataFrame:
        with cached(feed.parsed(include_symbols(landed[feed], watchlist))) as parsed:
            rows, _ = run_concurrently(
                spark,
                lambda: materialize(rows_to_load(feed, feed.latest_accepted(parsed))),
                lambda: _replace_quarantine(warehouse, feed, parsed),
            )
        return rows

    raw = RawTables(
        *run_concurrently(spark, *[partial(prepare_feed, feed) for feed in FEEDS])
    )
    invalid_symbols = (
        warehouse.quarantine("symbols").replace(symbols_failing_mart_checks(raw)).read()
    )
    valid_raw = RawTables(*[exclude_symbols(rows, invalid_symbols) for rows in raw])
    features, *_ = run_concurrently(
        spark,
        # Valid symbols have one bar per day, so there are no hot keys.
        lambda: publish.publish_marts(warehouse, valid_raw, hot=None),
        lambda: publish.publish_article_fact(warehouse, valid_raw.news),
        *[
            partial(_replace_raw_table, warehouse, feed, rows)
            for feed, rows in zip(FEEDS, valid_raw)
        ],
    )
    publish.publish_views(warehouse, *publish.STAGING_VIEWS)
    return _check_train_and_serve(warehouse, features, run)


def rebuild_signals(warehouse: Warehouse, raw_dir: str, run: RunSettings) -> DataFrame:
    """Run the nightly pipeline over the full history, after deduplicating repeated and corrected loads."""
    raw = read_raw_tables(warehouse.spark, raw_dir)
    invalid_raw = RawTables(
        unusable_bars(raw.prices),
        rows_with_null_key(raw.news, "symbol", "published_at"),
        rows_with_null_key(raw.earnings, *EARNINGS_KEY),
    )
    quarantine_tasks = [
        partial(warehouse.quarantine(name).replace, rows)
        for name, rows in zip(RAW_TABLE_NAMES, invalid_raw)
    ]
    build_marts = partial(
        publish.publish_marts, warehouse, deduplicate_raw_tables(raw), hot=None
    )
    features, *_ = run_concurrently(warehouse.spark, build_marts, *quarantine_tasks)
    return _check_train_and_serve(warehouse, features, run)


def incremental_signals(
    warehouse: Warehouse, landed: LandedResponses, run: RunSettings
) -> DataFrame:
    """Run the nightly pipeline incrementally: upsert responses, recompute affected features, train and serve.

    A feed's first run bootstraps its upsert table from the published raw table, if there is one.
    Every step is idempotent, so an interrupted run can be retried with the same responses.
    """
    spark = warehouse.spark
    mart = IncrementalFeatures(warehouse)
    tables = {feed: UpsertTable(warehouse, feed) for feed in FEEDS}

    def upsert_feed(feed: Feed) -> DataFrame:
        if tables[feed].is_empty() and warehouse.holds(RAW, feed.raw_table):
            tables[feed].merge_rows(warehouse.scan(RAW, feed.raw_table), "history")
        with cached(feed.parsed(landed[feed])) as responses:
            tables[feed].merge_responses(responses, run.name)
            return materialize(tables[feed].days_of(responses).distinct())

    affected_days = union_by_name(
        run_concurrently(spark, *[partial(upsert_feed, feed) for feed in FEEDS])
    ).distinct()
    if mart.last_load is None:
        mart.restate(
            RawTables(*[table.read() for table in tables.values()]),
            None,
            to_naive_utc(run.run_time),
        )
    else:
        with measured(affected_days):
            current = RawTables(
                *[table.read_days(affected_days) for table in tables.values()]
            )
            mart.restate(current, affected_days, to_naive_utc(run.run_time))
    train_and_predict(
        warehouse, warehouse.scan(MART, "features_daily", with_periods=True), run
    )
    return publish.publish_serving_views(warehouse)
