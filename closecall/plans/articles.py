"""Append-only article tables that deduplicate repeated deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions.columns import any_of, all_not_null
from closecall.functions.times import date_of, time_literal
from closecall.operators.versions import unseen_articles
from closecall.schemas import DISTINCT_ARTICLES, PERIOD_END
from closecall.session import measured
from closecall.sources.tables import Table
from closecall.sources.warehouse import RAW, Warehouse


class PublicationRanges:
    """Publication time ranges for a set of articles, one per calendar year.

    Filters built from the ranges let a scan prune stored rows that can't match those articles. Using
    one range per year keeps an outlier, such as an article from 1970, from forcing a full-history scan.
    """

    def __init__(self, articles: DataFrame):
        by_year = articles.where(all_not_null("published_at")).groupBy(
            F.year("published_at")
        )
        ranges = by_year.agg(F.min("published_at"), F.max("published_at")).collect()
        self._ranges = [
            (time_literal(min_ts), time_literal(max_ts)) for _, min_ts, max_ts in ranges
        ]

    def meet(self, start_col: str, end_col: str, margin_minutes: int) -> Column:
        """Return a predicate for whether the interval between two columns overlaps any range padded by the margin."""
        margin = F.make_dt_interval(mins=F.lit(margin_minutes))
        overlaps = [
            (F.col(start_col) <= max_ts + margin) & (F.col(end_col) >= min_ts - margin)
            for min_ts, max_ts in self._ranges
        ]
        return any_of([F.lit(False), *overlaps])

    def months(self) -> Column:
        """Return a predicate for whether a row's monthly partition overlaps any range."""
        partition_bounds = [
            (date_of(min_ts), F.last_day(date_of(max_ts)))
            for min_ts, max_ts in self._ranges
        ]
        return any_of(
            [
                F.lit(False),
                *[F.col(PERIOD_END).between(*bounds) for bounds in partition_bounds],
            ]
        )


def article_days(articles: DataFrame) -> DataFrame:
    """Return the distinct non-null (``symbol``, ``date``) pairs in the articles."""
    return (
        articles.select("symbol", date_of("published_at").alias("date"))
        .dropna()
        .distinct()
    )


def read_articles_for_days(
    table: Table, symbol_dates: DataFrame, ranges: PublicationRanges
) -> DataFrame:
    """Read the articles matching ``symbol_dates`` and add ``date``. Only the months in ``ranges`` are scanned."""
    existing = (
        table.read(with_periods=True)
        .where(ranges.months())
        .withColumn("date", date_of("published_at"))
    )
    return existing.join(symbol_dates, ["symbol", "date"], "left_semi")


def get_or_create_article_table(warehouse: Warehouse, name: str) -> Table:
    """Return a raw-layer table of distinct articles, creating it if it doesn't exist."""
    return warehouse.table(RAW, name, DISTINCT_ARTICLES).create()


def append_new_articles(
    table: Table,
    articles: DataFrame,
    ranges: PublicationRanges,
    batch: str | None = None,
) -> Table:
    """Append articles not yet in the table, without rewriting data. ``ranges`` must cover their publication times."""
    with measured(article_days(articles)) as symbol_dates:
        return table.append(
            unseen_articles(
                articles, read_articles_for_days(table, symbol_dates, ranges)
            ),
            batch,
        )
