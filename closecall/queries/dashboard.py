"""Dashboard queries for the latest signals, their quality metrics and their history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.defaults import NEWS_PANEL_DAYS
from closecall.operators import facts, panels, selection, serving, staging
from closecall.plans import nightly, publish
from closecall.plans.dashboard import Dashboard
from closecall.queries import RUN_TIME, SYMBOL
from closecall.session import run_concurrently
from closecall.sources.inputs import read_for_parsing, read_input
from closecall.sources.warehouse import Warehouse

# Maps each panel to its (time, value, label) columns in the combined summary.
_SUMMARY_COLUMNS = {
    "signal_leaderboard": ("date", "p_up_pct", "confidence"),
    "symbol_snapshot": ("date", "p_up", "confidence"),
    "prediction_history": ("date", "p_up_pct", "model_version"),
    "metric_trend": ("trained_at", "auc", "model_version"),
    "recent_news": ("published_at", "NULL", "headline"),
    "recent_earnings": ("report_date", "surprise_rounded", "NULL"),
}


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ml_predictions_daily")


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ml_model_metrics")


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.predictions_with_qc(
        _predictions(spark, data_dir), _metrics(spark, data_dir)
    )


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction for each symbol."""
    return serving.latest_predictions(_predictions(spark, data_dir))


def last_trained_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest training timestamp for each symbol."""
    return serving.last_trained_at(_metrics(spark, data_dir))


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model metrics for each symbol."""
    return serving.latest_metrics(_metrics(spark, data_dir))


def predictions_with_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the serving views over the metrics and prediction logs, and return the signals."""
    warehouse = Warehouse.scratch(spark)
    publish.register_external_tables(warehouse, data_dir, publish.LOG_NAMES)
    return publish.publish_serving_views(warehouse)


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest signals, sorted by symbol."""
    return serving.signals_by_symbol(_signals(spark, data_dir))


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols that have a prediction, in sorted order."""
    return serving.distinct_symbols(_predictions(spark, data_dir))


def filter_by_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals that meet the minimum AUC threshold."""
    return serving.filter_by_auc(_signals(spark, data_dir))


def confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals with their confidence bands."""
    return serving.with_confidence(_signals(spark, data_dir))


def signal_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs for the latest signals."""
    return serving.signal_kpis(_signals(spark, data_dir))


def auc_filter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs at each threshold of the minimum-AUC slider."""
    return serving.auc_filter_sweep(_signals(spark, data_dir))


def signal_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals that meet the AUC threshold, ranked by probability."""
    return serving.signal_leaderboard(_signals(spark, data_dir))


def symbol_snapshot(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return the explorer's summary card for each symbol that has a prediction."""
    return serving.symbol_snapshot(_signals(spark, data_dir), symbol)


def point_in_time_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each historical prediction to its model's metrics as of prediction time."""
    return serving.point_in_time_qc(
        _predictions(spark, data_dir), _metrics(spark, data_dir)
    )


def prediction_history(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    run_time: dt.datetime = RUN_TIME,
) -> DataFrame:
    """Return predictions from the last 180 days."""
    return panels.prediction_history(
        _predictions(spark, data_dir), symbol, today=run_time.date()
    )


def recent_metrics(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return the 300 most recent training results."""
    return panels.recent_metrics(_metrics(spark, data_dir), symbol)


def metric_trend(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return each symbol's last 300 training results in chronological order."""
    return panels.metric_trend(_metrics(spark, data_dir), symbol)


def recent_news(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    run_time: dt.datetime = RUN_TIME,
) -> DataFrame:
    """Return each symbol's 200 most recent articles from the last 60 days."""
    articles = facts.article_fact(read_input(spark, data_dir, "raw_news"))
    return panels.recent_news(articles, symbol, today=run_time.date())


def recent_earnings(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return each symbol's most recent earnings records, with the surprise rounded for display."""
    return panels.recent_earnings(
        facts.earnings_fact(read_input(spark, data_dir, "raw_earnings")), symbol
    )


def filter_recent(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Return all staged articles from the last 60 days."""
    news = staging.stage_news(read_input(spark, data_dir, "raw_news"))
    return selection.filter_recent(
        news, "published_at", NEWS_PANEL_DAYS, run_time.date()
    )


def filter_symbol(
    spark: SparkSession, data_dir: str, symbol: str | None = SYMBOL
) -> DataFrame:
    """Return staged articles for ``symbol``, or for all symbols if it is None or empty."""
    return selection.filter_symbol(
        staging.stage_news(read_input(spark, data_dir, "raw_news")), symbol
    )


def _summarize_panels(request: Dashboard) -> DataFrame:
    kpis = request.signal_kpis().unpivot([], None, "label", "value")
    panel_dfs = [
        getattr(request, panel)()
        .selectExpr(
            "symbol",
            f"CAST({time} AS timestamp_ntz) AS event_time",
            f"{value} AS value",
            f"{label} AS label",
        )
        .withColumn("panel", F.lit(panel))
        for panel, (time, value, label) in _SUMMARY_COLUMNS.items()
    ]
    return selection.union_by_name(
        [*panel_dfs, kpis.withColumn("panel", F.lit("signal_kpis"))]
    )


def serve_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a warehouse and return every panel for two requests: all symbols and a single symbol."""
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: nightly.import_history(warehouse, data_dir, publish.LOG_NAMES),
        lambda: publish.publish_article_fact(
            warehouse, read_for_parsing(spark, data_dir, "raw_news")
        ),
        lambda: publish.publish_earnings_fact(
            warehouse, read_input(spark, data_dir, "raw_earnings")
        ),
    )
    publish.publish_serving_views(warehouse)
    requests = [
        Dashboard(warehouse, today=dt.date(2025, 10, 15), days=90, min_auc=0.55),
        Dashboard(warehouse, SYMBOL, RUN_TIME.date()),
    ]
    summaries = (
        _summarize_panels(request).withColumn("request", F.lit(request_id))
        for request_id, request in enumerate(requests, 1)
    )
    return selection.union_by_name(summaries).select(
        "request", "panel", "symbol", "event_time", "value", "label"
    )
