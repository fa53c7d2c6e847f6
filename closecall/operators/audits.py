"""Data quality audits for the raw layer: freshness, revisions, completeness and reconciliation."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closecall.functions.columns import bind_once, all_not_null
from closecall.functions.documents import json_type_name, parse_complete_json
from closecall.functions.numeric import nan_to_null, relative_change, sum_where
from closecall.functions.times import date_of, epoch_to_date, midnight, weekdays_between
from closecall.operators.facts import symbol_date_window
from closecall.operators.responses import price_arrays
from closecall.operators.selection import union_by_name
from closecall.operators.series import with_bounded_window, with_running_aggregates
from closecall.operators.skew import hot_keys
from closecall.operators.versions import BAR_KEY, usable_bars
from closecall.schemas import RawTables

LONG_WEEKEND_DAYS = 4


def raw_events(raw: RawTables) -> DataFrame:
    """Union all raw tables, keeping each row's feed, symbol, event date and load timestamp."""
    feeds = {
        "prices": (raw.prices, epoch_to_date("ts")),
        "news": (raw.news, date_of("published_at")),
        "earnings": (raw.earnings, F.col("report_date")),
    }
    return union_by_name(
        df.select(
            F.lit(feed).alias("feed"), "symbol", event_date.alias("date"), "load_ts"
        )
        for feed, (df, event_date) in feeds.items()
    )


def feed_freshness(raw: RawTables) -> DataFrame:
    """Compute the load volume and ingestion lag in days per feed and load date.

    The exact median is computed from a lag histogram, whose size is bounded by the number of dates.
    """
    group_keys = ["feed", "load_date"]
    events = raw_events(raw).withColumn("load_date", date_of("load_ts"))
    symbol_counts = events.groupBy(*group_keys).agg(
        F.count_distinct("symbol").alias("n_symbols")
    )
    histogram = (
        events.groupBy(*group_keys, "date")
        .count()
        .withColumn("lag", F.datediff("load_date", "date"))
    )
    dated_count = F.sum(F.when(all_not_null("lag"), F.col("count")))
    lag_window = Window.partitionBy(*group_keys).orderBy("lag")
    full_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lag_stats = (
        histogram.withColumn(
            "past_half",
            2 * dated_count.over(lag_window) >= dated_count.over(full_window),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_rows"),
            sum_where(~all_not_null("lag"), "count").alias("n_undated"),
            F.max("date").alias("newest_event_date"),
            F.min(F.when(F.col("past_half"), F.col("lag"))).alias("median_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
    return lag_stats.join(symbol_counts, group_keys).select(
        *group_keys,
        "n_rows",
        "n_symbols",
        "n_undated",
        "newest_event_date",
        "median_lag_days",
        "max_lag_days"
    )


def price_revisions(raw_prices: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each bar's close, with version numbers and validity intervals."""

    def flag_changes(df: DataFrame, load_window: WindowSpec) -> DataFrame:
        is_unchanged = all_not_null(F.lag("load_ts").over(load_window)) & F.lag(
            "close"
        ).over(load_window).eqNullSafe(F.col("close"))
        return df.withColumn("changes", ~is_unchanged)

    def with_valid_to(df: DataFrame, load_window: WindowSpec) -> DataFrame:
        return df.withColumn("valid_to", F.lead("load_ts").over(load_window))

    keyed_bars = raw_prices.where(all_not_null(*BAR_KEY))
    is_hot_key = hot_keys(keyed_bars, "symbol")
    if is_hot_key is not None:
        is_hot_key = hot_keys(
            keyed_bars.where(is_hot_key).select(*BAR_KEY, "load_ts").distinct(),
            *BAR_KEY
        )
    closes_by_load = keyed_bars.groupBy(*BAR_KEY, "load_ts").agg(
        F.max(nan_to_null("close")).alias("close")
    )
    changes = with_bounded_window(
        closes_by_load, BAR_KEY, ["load_ts"], flag_changes, hot=is_hot_key, before=1
    ).where("changes")
    versions = with_running_aggregates(
        changes, BAR_KEY, ["load_ts"], hot=is_hot_key, sums={"version": F.lit(1)}
    )
    return with_bounded_window(
        versions, BAR_KEY, ["load_ts"], with_valid_to, hot=is_hot_key, after=1
    ).select(
        *BAR_KEY,
        F.col("version").cast("int"),
        "close",
        F.col("load_ts").alias("valid_from"),
        "valid_to"
    )


def price_gaps(closes: DataFrame, max_days: int = LONG_WEEKEND_DAYS) -> DataFrame:
    """Find consecutive daily closes more than ``max_days`` apart and compute the return across each gap."""
    window = symbol_date_window()
    returns = closes.select(
        "symbol",
        F.lag("date").over(window).alias("last_date"),
        F.col("date").alias("resume_date"),
        relative_change("close", F.lag("close").over(window)).alias("gap_return"),
    )
    missing_weekdays = weekdays_between("last_date", "resume_date").alias(
        "missing_weekdays"
    )
    gaps = returns.where(F.datediff("resume_date", "last_date") > max_days)
    return gaps.select(
        "symbol", "last_date", "resume_date", missing_weekdays, "gap_return"
    )


def unmatched_events(raw: RawTables) -> DataFrame:
    """Count, per feed and symbol, the events that match a bar date and those the feature joins drop."""
    feed_counts = [
        F.count_if(F.col("feed") == feed).alias(feed)
        for feed in ("prices", "news", "earnings")
    ]
    daily_counts = (
        raw_events(raw)
        .where(all_not_null("symbol"))
        .groupBy("symbol", "date")
        .agg(*feed_counts)
    )
    symbol_window = Window.partitionBy("symbol")
    bar_date = F.when(F.col("prices") > 0, F.col("date"))
    match_status = (
        F.when(~all_not_null("date"), "n_undated")
        .when(all_not_null(bar_date), "n_matched")
        .when(
            F.col("date").between(
                F.min(bar_date).over(symbol_window), F.max(bar_date).over(symbol_window)
            ),
            "n_between",
        )
        .otherwise("n_outside")
    )
    events = daily_counts.withColumn("fate", match_status).unpivot(
        ["symbol", "fate"], ["news", "earnings"], "feed", "events"
    )
    statuses = ("n_matched", "n_between", "n_outside", "n_undated")
    return (
        events.where(F.col("events") > 0)
        .groupBy("feed", "symbol")
        .agg(
            *[
                sum_where(F.col("fate") == status, "events").alias(status)
                for status in statuses
            ]
        )
    )


def late_data_impact(
    raw_prices: DataFrame, raw_news: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Find days before ``cutoff`` whose close or article count was changed by loads on or after ``cutoff``."""
    loaded_before_cutoff = F.col("load_ts") < midnight(cutoff)
    version = F.struct("load_ts", "ts", "close")
    closes = (
        usable_bars(raw_prices)
        .groupBy("symbol", "date")
        .agg(
            F.max(F.when(loaded_before_cutoff, version))["close"].alias("close_then"),
            F.max(version)["close"].alias("close_now"),
        )
    )
    article_counts = raw_news.groupBy(
        "symbol", date_of("published_at").alias("date")
    ).agg(
        F.count_if(loaded_before_cutoff).alias("articles_then"),
        F.count("*").alias("articles_now"),
    )
    comparison = closes.join(article_counts, ["symbol", "date"], "left").fillna(
        0, ["articles_then", "articles_now"]
    )
    is_unchanged = F.col("close_then").eqNullSafe(F.col("close_now")) & (
        F.col("articles_then") == F.col("articles_now")
    )
    return comparison.where((F.col("date") < cutoff) & ~is_unchanged)


def payload_key_census(raw_news: DataFrame, raw_earnings: DataFrame) -> DataFrame:
    """Profile the top-level JSON keys and value types in raw payloads, with their first and last load times."""
    records = union_by_name(
        df.select(F.lit(feed).alias("feed"), "raw_payload", "load_ts")
        for feed, df in (("news", raw_news), ("earnings", raw_earnings))
    )
    entries = F.explode(
        parse_complete_json("raw_payload", "map<string, variant>")
    ).alias("json_key", "value")
    typed_entries = records.select("feed", "load_ts", entries).withColumn(
        "sql_type", F.schema_of_variant("value")
    )
    return typed_entries.groupBy(
        "feed", "json_key", json_type_name("sql_type").alias("json_type")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("load_ts").alias("first_load_ts"),
        F.max("load_ts").alias("last_load_ts"),
    )


def payload_reconciliation(raw_prices: DataFrame) -> DataFrame:
    """Reconcile stored closes against their raw payloads and count the results per load date and status.

    Each row is checked before the aggregation, so the large payloads are never shuffled.
    """

    def reconcile_close(arrays: Column) -> Column:
        matches = F.zip_with(
            arrays["t"],
            arrays["c"],
            lambda ts, close: F.when(
                ts == F.col("ts"), nan_to_null(close).eqNullSafe(nan_to_null("close"))
            ),
        )
        return F.when(arrays.isNull(), "no_payload").otherwise(
            bind_once(F.array_max(matches), classify_match)
        )

    def classify_match(is_match: Column) -> Column:
        return (
            F.when(is_match.isNull(), "no_bar")
            .when(is_match, "ok")
            .otherwise("close_differs")
        )

    status = bind_once(price_arrays("raw_payload", "t", "c"), reconcile_close)
    reconciled = raw_prices.select(
        date_of("load_ts").alias("load_date"), status.alias("status"), "symbol"
    )
    return reconciled.groupBy("load_date", "status").agg(
        F.count("*").alias("n_rows"), F.count_distinct("symbol").alias("n_symbols")
    )
