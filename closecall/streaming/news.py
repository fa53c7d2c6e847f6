"""Streaming jobs over news responses and stored articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.operators.bursts import (
    GAP_MINUTES,
    MIN_BURST_ARTICLES,
    article_spans,
    merge_spans,
)
from closecall.operators.facts import news_daily_counts, with_rolling_news
from closecall.operators.responses import NEWS
from closecall.operators.selection import (
    exclude_symbols,
    include_symbols,
    union_by_name,
)
from closecall.operators.versions import rows_with_null_key
from closecall.plans.articles import (
    PublicationRanges,
    append_new_articles,
    get_or_create_article_table,
)
from closecall.schemas import DISTINCT_ARTICLES, RAW_NEWS, RESPONSES, select_fields
from closecall.session import cached, measured, run_concurrently
from closecall.sources.warehouse import SELECT_ALL_TEMPLATE, Warehouse
from closecall.streaming.job import MergingJob, is_batch_applied


class IngestNews(MergingJob):
    """Deduplicate articles from overlapping news responses into an append-only table."""

    name = "ingest_news"
    inputs = {"news_payloads": RESPONSES}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._feed = get_or_create_article_table(warehouse, "article_feed")

    def apply(self, batch_id: int, responses_df: DataFrame) -> None:
        batch_name = self.batch_name(batch_id)
        quarantine = self.warehouse.quarantine
        with (
            cached(NEWS.parsed(responses_df)) as parsed_df,
            cached(NEWS.raw_rows(parsed_df)) as articles_df,
        ):
            time_ranges = PublicationRanges(articles_df)
            run_concurrently(
                self.spark,
                lambda: quarantine(NEWS.landing_table).append(
                    NEWS.rejected(parsed_df), batch_name
                ),
                lambda: quarantine("article_feed").append(
                    rows_with_null_key(articles_df, "published_at"), batch_name
                ),
                lambda: append_new_articles(
                    self._feed, articles_df, time_ranges, batch_name
                ),
            )

    def read(self) -> DataFrame:
        return self._feed.read()


class NewsDaily(MergingJob):
    """Incrementally update daily and rolling article counts.

    Counts are committed together with the batch ID, so a retried batch is skipped
    and the stream holds no state in memory.
    """

    name = "news_daily"
    inputs = {"raw_news": select_fields(RAW_NEWS, "symbol", "published_at")}

    _SCHEMA = "symbol string, date date, articles_1d bigint, articles_3d bigint"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._days = warehouse.keyed(
            "news_daily", self._SCHEMA, "date", SELECT_ALL_TEMPLATE
        )

    def apply(self, batch_id: int, articles_df: DataFrame) -> None:
        """Recompute rolling sums for the batch's symbols and rewrite the partitions whose counts changed."""
        table = self._days
        if is_batch_applied(table, batch_id):
            return
        with (
            cached(news_daily_counts(articles_df.dropna())) as deltas_df,
            measured(deltas_df.select("symbol").distinct()) as symbols_df,
            cached(
                self._rolled(
                    include_symbols(
                        table.read(table.parts_of_symbols(symbols_df)), symbols_df
                    ),
                    deltas_df,
                )
            ) as rolling_df,
        ):
            partitions = table.parts_of(rolling_df.where("moved"))
            updates_df = rolling_df.where(table.within(partitions)).drop("moved")
            table.rewrite(
                lambda df: union_by_name([exclude_symbols(df, symbols_df), updates_df]),
                partitions,
                mark=batch_id,
            )

    @staticmethod
    def _rolled(existing_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        counts = F.struct("articles_1d", "articles_3d")
        daily_df = (
            union_by_name([existing_df.withColumn("was", counts), deltas_df])
            .repartition("symbol")
            .groupBy("symbol", "date")
            .agg(F.sum("articles_1d").alias("articles_1d"), F.max("was").alias("was"))
        )
        return (
            with_rolling_news(daily_df)
            .withColumn("moved", ~counts.eqNullSafe(F.col("was")))
            .drop("was")
        )

    def read(self) -> DataFrame:
        return self._days.read()


class NewsBursts(MergingJob):
    """Detect bursts by sessionizing distinct articles per symbol. A late article can extend or merge bursts.

    Sessions with fewer than ``min_articles`` are also stored, since they may reach the threshold later.
    """

    name = "news_bursts"
    inputs = {"raw_news": DISTINCT_ARTICLES}

    _SCHEMA = "symbol string, started_at timestamp_ntz, ended_at timestamp_ntz, n_articles bigint"

    def __init__(
        self,
        warehouse: Warehouse,
        gap_minutes: int = GAP_MINUTES,
        min_articles: int = MIN_BURST_ARTICLES,
    ):
        super().__init__(warehouse)
        self._gap = gap_minutes
        self._min_articles = min_articles
        self._seen = get_or_create_article_table(warehouse, "burst_articles")
        view_sql = f"{SELECT_ALL_TEMPLATE} WHERE n_articles >= {min_articles:d}"
        self._runs = warehouse.keyed(
            "news_bursts", self._SCHEMA, "started_at", view_sql
        )

    def apply(self, batch_id: int, articles_df: DataFrame) -> None:
        if is_batch_applied(self._runs, batch_id):
            return
        batch_name = self.batch_name(batch_id)
        time_ranges = PublicationRanges(articles_df)
        # Read the new articles back from the committed batch so that a retry sees the same rows.
        new_df = append_new_articles(
            self._seen, articles_df, time_ranges, batch_name
        ).read(batch_name)
        with measured(new_df.select("symbol").distinct()) as symbols_df:
            existing_df = include_symbols(
                self._runs.read(self._runs.parts_of_symbols(symbols_df)), symbols_df
            )
            candidates_df = existing_df.where(
                time_ranges.meet("started_at", "ended_at", self._gap)
            )
            partitions = self._runs.parts_of(
                union_by_name(
                    [
                        new_df.withColumnRenamed("published_at", "started_at"),
                        candidates_df,
                    ]
                )
            )
        spans_df = article_spans(new_df, self._gap)
        self._runs.rewrite(
            lambda df: merge_spans(df.unionByName(spans_df), self._gap),
            partitions,
            mark=batch_id,
        )

    def read(self) -> DataFrame:
        return self._runs.read().where(F.col("n_articles") >= self._min_articles)
