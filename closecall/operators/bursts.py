"""Detect news bursts by sessionizing each symbol's articles on publication time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions.times import epoch_microseconds

GAP_MINUTES = 60
MIN_BURST_ARTICLES = 3


def _aggregate_spans(df: DataFrame, *keys: str) -> DataFrame:
    spans = df.groupBy("symbol", *keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_articles").alias("n_articles"),
    )
    return spans.drop(*keys)


def article_spans(articles: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Pre-aggregate deduplicated articles into one span per symbol and tumbling window of ``gap_minutes``.

    Articles in the same window always belong to the same session, so the sessions are unaffected. The
    number of spans per symbol is bounded by the time range, regardless of article volume.
    """
    published_micros = epoch_microseconds("published_at")
    single_article_spans = articles.select(
        "symbol",
        (
            published_micros - F.pmod(published_micros, F.lit(gap_minutes * 60_000_000))
        ).alias("interval"),
        F.col("published_at").alias("started_at"),
        F.col("published_at").alias("ended_at"),
        F.lit(1).alias("n_articles"),
    )
    return _aggregate_spans(single_article_spans, "interval")


def merge_spans(spans: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Merge a symbol's spans that overlap or are at most ``gap_minutes`` apart. Input may include prior sessions."""
    window = Window.partitionBy("symbol").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens",
        F.col("started_at")
        > F.timestamp_add("MINUTE", F.lit(gap_minutes), max_previous_end),
    )
    return _aggregate_spans(
        flagged.withColumn("run", F.count_if("opens").over(window)), "run"
    )
