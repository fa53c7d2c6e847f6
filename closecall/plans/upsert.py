"""Tables maintained by upsert, with one current row per price bar, article or earnings period."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions.numeric import nan_to_null
from closecall.functions.times import date_of, epoch_to_date
from closecall.operators import versions
from closecall.operators.responses import EARNINGS, NEWS, PRICES, Feed
from closecall.schemas import INPUT_TABLES
from closecall.session import cached, run_concurrently
from closecall.sources.tables import create_empty_df
from closecall.sources.warehouse import SELECT_ALL_TEMPLATE, Warehouse

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class _UpsertRule:
    """A feed's event-time column, date conversion, and functions to transform and deduplicate raw rows."""

    time_column: str
    dated_by: Callable[[str], Column]
    resolve: Callable[[DataFrame], DataFrame]
    reshape: Callable[[DataFrame], DataFrame] = lambda df: df


_UPSERT_RULES = {
    PRICES: _UpsertRule("ts", epoch_to_date, versions.current_bars),
    NEWS: _UpsertRule(
        "published_at", F.col, versions.current_articles, versions.article_sightings
    ),
    EARNINGS: _UpsertRule(
        "report_date", F.col, partial(versions.current_earnings, clean=nan_to_null)
    ),
}


class UpsertTable:
    """A table holding the latest version of each record in a feed.

    The most recent load takes precedence, so merges are idempotent and order-independent. Each merge
    is atomic and rewrites only the affected partitions. The table is published in the mart layer as
    ``current_<feed>``.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self._warehouse = warehouse
        self._feed = feed
        self._rule = _UPSERT_RULES[feed]
        self._name = f"current_{feed.name}"
        empty_df = self._rule.resolve(
            self._rule.reshape(
                create_empty_df(warehouse.spark, INPUT_TABLES[feed.raw_table])
            )
        )
        date_expr = self._rule.dated_by(self._rule.time_column)
        self._table = warehouse.keyed(
            self._name, empty_df.schema.toNullable(), date_expr, SELECT_ALL_TEMPLATE
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        return self._table.read()

    def is_empty(self) -> bool:
        """Return whether no rows have been merged since the table was created or reset."""
        return self._table.read().isEmpty()

    def _date(self) -> Column:
        return date_of(self._rule.dated_by(self._rule.time_column)).alias("date")

    def days_of(self, responses: DataFrame) -> DataFrame:
        """Return the ``symbol`` and ``date`` of every row that merging these responses could affect."""
        return self._feed.raw_rows(responses).select("symbol", self._date()).dropna()

    def read_days(self, symbol_dates: DataFrame) -> DataFrame:
        """Read the current rows for the given (symbol, date) pairs, scanning only the matching partitions."""
        event_time = (
            F.unix_date("date").cast("long") * _SECONDS_PER_DAY
            if self._feed is PRICES
            else F.col("date")
        )
        pruned_df = self._table.read(
            self._table.parts_of(
                symbol_dates.withColumn(self._rule.time_column, event_time)
            )
        )
        return (
            pruned_df.select("*", self._date())
            .join(symbol_dates, ["symbol", "date"], "left_semi")
            .drop("date")
        )

    def merge_rows(self, raw_df: DataFrame, batch: str | None = None) -> None:
        """Upsert raw rows and quarantine those with a null key. A named ``batch`` is quarantined only once."""
        rule = self._rule
        null_key_df = versions.rows_with_null_key(raw_df, "symbol", rule.time_column)
        updates = rule.reshape(raw_df).select(self._table.schema.names)
        run_concurrently(
            self._warehouse.spark,
            lambda: self._warehouse.quarantine(self._name).append(null_key_df, batch),
            lambda: self._table.merge(
                updates, versions.make_merge_function(rule.resolve)
            ),
        )

    def merge_responses(self, responses: DataFrame, batch: str | None = None) -> None:
        """Upsert all rows parsed from landed responses and quarantine rejected responses."""
        feed = self._feed
        responses = feed.parsed(responses)
        raw_df = feed.raw_rows(responses)
        if "raw_payload" not in self._table.schema.names:
            # Only the quarantine table needs the JSON payload, so avoid caching it for rows with a valid key.
            raw_df = raw_df.withColumn(
                "raw_payload",
                F.when(F.col(self._rule.time_column).isNull(), F.col("raw_payload")),
            )
        with cached(responses), cached(raw_df):
            run_concurrently(
                self._warehouse.spark,
                lambda: self._warehouse.quarantine(feed.landing_table).append(
                    feed.rejected(responses), batch
                ),
                lambda: self.merge_rows(raw_df, batch),
            )
