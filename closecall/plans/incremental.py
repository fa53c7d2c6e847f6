"""Update the feature mart incrementally from new loads, without rescanning historical raw rows."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.functions.columns import all_not_null
from closecall.operators import repairs
from closecall.operators.facts import news_daily_counts
from closecall.operators.quality import (
    DECLARED_CHECKS,
    quality_report,
    evaluate_quality_report,
)
from closecall.operators.selection import union_by_name
from closecall.operators.skew import hot_keys
from closecall.operators.versions import deduplicate_articles
from closecall.plans.articles import (
    PublicationRanges,
    append_new_articles,
    article_days,
    get_or_create_article_table,
    read_articles_for_days,
)
from closecall.schemas import INPUT_TABLES, PERIOD_END, RAW_TABLE_NAMES, RawTables
from closecall.session import cached, materialize, run_concurrently
from closecall.sources.inputs import input_path
from closecall.sources.tables import create_empty_df
from closecall.sources.warehouse import RAW, Warehouse

_MART_CHECKS = [
    checks for checks in DECLARED_CHECKS if checks.relation == "features_daily"
]


class IncrementalFeatures:
    """A feature mart that always matches a full rebuild from the deduplicated rows of all applied loads.

    An increment recomputes each symbol only from its earliest changed date and rewrites only the
    partitions that changed. Every step is idempotent, so an interrupted increment can simply be
    rerun. Each completed increment publishes the mart as ``features_daily``.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._days = warehouse.keyed(
            "features_daily", repairs.DAYS_SCHEMA, "date", repairs.MART_VIEW
        )

    def read(self) -> DataFrame:
        """Read the mart as of the last completed increment."""
        daily_rows = self._days.read().withColumn(PERIOD_END, F.lit(None))
        return self._warehouse.spark.sql(repairs.MART_VIEW, rows=daily_rows).drop(
            PERIOD_END
        )

    @property
    def last_load(self) -> dt.datetime | None:
        """The high watermark: the latest load timestamp applied so far."""
        watermark = self._days.mark
        return dt.datetime.fromisoformat(watermark) if watermark else None

    def catch_up(self, raw_dir: str | None = None) -> None:
        """Apply new and modified raw table files from ``raw_dir``, or from the warehouse by default.

        Feeds load independently and responses arrive late, so load timestamps can't identify new data.
        A processed-file log is used instead. It is updated last, and reapplying a file is a no-op.
        """
        spark = self._warehouse.spark
        processed_files = self._warehouse.table(RAW, "feature_files")

        def list_files(name: str) -> DataFrame:
            path = (
                input_path(raw_dir, name)
                if raw_dir
                else self._warehouse.table(RAW, name).create().files.location
            )
            listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
            return listing.select(
                F.lit(name).alias("table"), "path", "length", "modificationTime"
            )

        files = union_by_name(map(list_files, RAW_TABLE_NAMES))
        new_files = materialize(
            files.join(processed_files.read(), files.columns, "left_anti")
            if processed_files.exists()
            else files
        )
        paths = dict(new_files.groupBy("table").agg(F.collect_list("path")).collect())

        def read_new_files(name: str) -> DataFrame:
            schema = INPUT_TABLES[name]
            return (
                spark.read.schema(schema).parquet(*paths[name])
                if name in paths
                else create_empty_df(spark, schema)
            )

        if paths:
            self.apply(RawTables(*map(read_new_files, RAW_TABLE_NAMES)))
            processed_files.append(new_files)

    def apply(self, increment: RawTables) -> None:
        """Merge raw rows, whether new or already applied, then validate the mart's key."""
        (max_load_ts,) = (
            union_by_name(df.select("load_ts") for df in increment)
            .agg(F.max("load_ts"))
            .first()
        )
        if max_load_ts is not None:
            symbols = union_by_name(
                df.select("symbol") for df in (increment.prices, increment.earnings)
            )
            news_counts, is_hot_key = run_concurrently(
                self._warehouse.spark,
                lambda: self._recount(increment.news),
                lambda: hot_keys(symbols, "symbol"),
            )
            self._merge(
                repairs.changed_days(
                    increment.prices, news_counts, increment.earnings, is_hot_key
                ),
                max_load_ts,
            )

    def restate(
        self, current: RawTables, symbol_dates: DataFrame | None, load_time: dt.datetime
    ) -> None:
        """Overwrite ``symbol_dates`` from ``current``, whose articles must be distinct, then validate the mart's key.

        Unlike ``apply``, this can delete a day's bar. If ``symbol_dates`` is None, the whole mart is replaced.
        """
        changes = repairs.changed_days(
            current.prices,
            news_daily_counts(current.news),
            current.earnings,
            F.lit(True),
        )
        if symbol_dates is not None:
            changes = symbol_dates.join(changes, ["symbol", "date"], "left")
        self._merge(changes, load_time, restated=True, whole=symbol_dates is None)

    def _recount(self, news: DataFrame) -> DataFrame:
        """Append new articles and recount the distinct articles for each symbol and date in ``news``."""
        articles = get_or_create_article_table(self._warehouse, "feature_articles")
        if not articles.batches():
            # On the initial load every article is new and every day is affected, so skip the lookup.
            return news_daily_counts(articles.append(deduplicate_articles(news)).read())
        ranges = PublicationRanges(news)
        return news_daily_counts(
            read_articles_for_days(
                append_new_articles(articles, news, ranges), article_days(news), ranges
            )
        )

    def _merge(
        self,
        changes: DataFrame,
        load_time: dt.datetime,
        restated: bool = False,
        whole: bool = False,
    ) -> None:
        table = self._days
        last_load = self.last_load
        partitions = None
        watermark = max(load_time, last_load or load_time).isoformat()
        if whole or last_load is None:
            table.replace(repairs.build_days(changes), watermark)
        else:
            changes = materialize(changes)
            with cached(repairs.first_change_dates(changes)) as first_changed:
                (earliest_date,) = first_changed.agg(F.min("since")).first()
                existing = repairs.prune_stored_days(
                    table.read(table.parts_of_symbols(first_changed)), earliest_date
                )
                recomputed = materialize(
                    repairs.recompute_days(existing, changes, first_changed, restated)
                )
                partitions = table.parts_of(recomputed.where("differs"))
                recomputed = recomputed.where(table.within(partitions)).drop("differs")
                table.rewrite(
                    lambda df: union_by_name(
                        [repairs.unaffected_days(df, first_changed), recomputed]
                    ),
                    partitions,
                    watermark,
                )
        # Each key belongs to a single partition, so unchanged partitions don't need revalidation.
        written = table.read(partitions).where(all_not_null("bar"))
        evaluate_quality_report(
            quality_report({"features_daily": written}, _MART_CHECKS)
        ).enforce()
