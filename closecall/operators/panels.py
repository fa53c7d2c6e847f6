"""Queries for the dashboard's history panels. Each covers one symbol, or all symbols if none is given."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall import defaults
from closecall.functions.columns import ascending, all_not_null
from closecall.functions.numeric import nan_to_null, round_for_display
from closecall.functions.signals import as_percent
from closecall.operators.selection import filter_recent, filter_symbol, top_per_key


def prediction_history(
    predictions: DataFrame,
    symbol: str | None = None,
    days: int = defaults.HISTORY_DAYS,
    today: dt.date | None = None,
) -> DataFrame:
    """Return predictions from the last ``days`` days, including reruns and all model versions.

    The result is sorted by date only when ``symbol`` is given.
    """
    recent = filter_recent(filter_symbol(predictions, symbol), "date", days, today)
    history = recent.withColumns(
        {"p_up": nan_to_null("p_up"), "p_up_pct": as_percent()}
    )
    history = history.orderBy("date") if symbol else history
    return history.select(
        "date", "symbol", "p_up", "p_up_pct", "pred_label", "model_version"
    )


def _latest_rows(
    df: DataFrame, symbol: str | None, order: list[Column], limit: int, per_symbol: bool
) -> DataFrame:
    filtered = filter_symbol(df.where(all_not_null("symbol")), symbol)
    return top_per_key(filtered, ["symbol"] if per_symbol else [], order, limit)


def _latest_runs(
    metrics: DataFrame, symbol: str | None, limit: int, per_symbol: bool
) -> DataFrame:
    runs = metrics.withColumns(
        {name: nan_to_null(name) for name in ("auc", "accuracy")}
    )
    order = [
        F.desc("trained_at"),
        *ascending("symbol", "model_version", "auc", "accuracy", "n_rows"),
    ]
    return _latest_rows(runs, symbol, order, limit, per_symbol)


def recent_metrics(
    metrics: DataFrame, symbol: str | None = None, limit: int = defaults.METRIC_ROWS
) -> DataFrame:
    """Return the latest training metrics. The limit applies overall, not per symbol."""
    latest = _latest_runs(metrics, symbol, limit, per_symbol=False)
    return latest.select(
        "place", "trained_at", "symbol", "auc", "accuracy", "n_rows", "model_version"
    )


def metric_trend(
    metrics: DataFrame, symbol: str | None = None, limit: int = defaults.METRIC_ROWS
) -> DataFrame:
    """Return each symbol's latest training metrics, numbered from the oldest run returned."""
    run_number = F.max("place").over(Window.partitionBy("symbol")) - F.col("place") + 1
    return _latest_runs(metrics, symbol, limit, per_symbol=True).select(
        "symbol",
        run_number.alias("run_number"),
        "trained_at",
        "auc",
        "accuracy",
        "n_rows",
        "model_version",
    )


def recent_news(
    articles: DataFrame,
    symbol: str | None = None,
    days: int = defaults.NEWS_PANEL_DAYS,
    today: dt.date | None = None,
    limit: int = defaults.NEWS_PANEL_ROWS,
    per_symbol: bool = True,
) -> DataFrame:
    """Return the latest rows of the article fact table from the last ``days`` days, per symbol or overall."""
    order = [F.desc("published_at"), *ascending("headline", "source", "url", "symbol")]
    latest = _latest_rows(
        filter_recent(articles, "published_at", days, today),
        symbol,
        order,
        limit,
        per_symbol,
    )
    return latest.select("symbol", "place", "published_at", "source", "headline", "url")


def recent_earnings(
    earnings: DataFrame,
    symbol: str | None = None,
    quarters: int = defaults.EARNINGS_QUARTERS,
    per_symbol: bool = True,
) -> DataFrame:
    """Return the latest rows of the earnings fact table, per symbol or overall. Null dates rank first."""
    order = [
        F.desc_nulls_first("date"),
        *ascending("surprise_pct", "actual_eps", "consensus_eps", "symbol"),
    ]
    return _latest_rows(
        earnings,
        symbol,
        order,
        quarters * defaults.EARNINGS_ROWS_PER_QUARTER,
        per_symbol,
    ).select(
        "symbol",
        "place",
        F.col("date").alias("report_date"),
        "surprise_pct",
        round_for_display("surprise_pct").alias("surprise_rounded"),
        F.col("actual_eps").alias("eps_actual"),
        F.col("consensus_eps").alias("eps_estimate"),
    )
