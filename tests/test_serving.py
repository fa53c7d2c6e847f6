"""Tests for served signals (against hand-computed values), views over the log tables and SQL queries on the marts."""

import pytest

from closecall.operators import facts, panels, serving
from closecall.plans import nightly, publish
from closecall.plans.dashboard import PANELS, Dashboard
from closecall.queries import dashboard
from closecall.queries.marts import HEAVY_NEWS_TRADING
from closecall.sources.inputs import read_raw_tables
from closecall.sources.warehouse import MART, Warehouse
from tests.messy import TODAY
from tests.support import assert_rows, make_datetime, make_date, table


def prediction(symbol, date, p_up, version="v1", minute=0):
    model_output = {
        "p_up": p_up,
        "pred_label": int(p_up >= 0.55),
        "model_version": version,
    }
    return {
        "symbol": symbol,
        "date": make_date(date),
        "inserted_at": make_datetime(date, 22, minute),
    } | model_output


def metric(symbol, date, auc):
    return {
        "symbol": symbol,
        "trained_at": make_datetime(date, 22),
        "auc": auc,
        "n_rows": 20,
        "model_version": "v1",
    }


PREDICTIONS = [
    prediction("AAA", "01-09", 0.40) | {"inserted_at": make_datetime("02-01")},
    prediction("AAA", "01-10", 0.58),
    prediction("AAA", "01-10", 0.70, "v2", minute=5),
    prediction("BBB", "01-10", 0.60),
    prediction("CCC", "01-08", 0.05),
    prediction("DDD", "01-10", 0.55),
]
METRICS = [
    metric("AAA", "01-09", 0.9),
    metric("AAA", "01-10", 0.65),
    metric("BBB", "01-10", None),
    metric("CCC", "01-10", 0.85),
]


@pytest.fixture
def logs(spark):
    return table(spark, "ml_predictions_daily", PREDICTIONS), table(
        spark, "ml_model_metrics", METRICS
    )


@pytest.fixture
def signals(logs):
    return serving.predictions_with_qc(*logs)


def test_symbol_snapshot(signals):
    expected = [
        ("AAA", 0.70, "v2", 0.65, "STRONG"),
        ("BBB", 0.60, "v1", None, "MODERATE"),
        ("CCC", 0.05, "v1", 0.85, "WEAK"),
        ("DDD", 0.55, "v1", None, "WEAK"),
    ]
    assert_rows(
        serving.symbol_snapshot(signals).select(
            "symbol", "p_up", "model_version", "auc", "confidence"
        ),
        expected,
    )


def test_signal_kpis_and_leaderboard(signals):
    assert_rows(serving.signal_kpis(signals), [(4, 2, 0.5, 0.75)])
    assert_rows(serving.signal_kpis(signals, min_auc=0.95), [(4, 0, None, None)])
    leaderboard = serving.signal_leaderboard(signals).select(
        "place", "symbol", "p_up_pct"
    )
    assert_rows(leaderboard, [(1, "AAA", 70.0), (2, "CCC", 5.0)])


@pytest.mark.parametrize(
    ("symbol", "counts"),
    [(None, [4, 6, 4]), ("", [4, 6, 4]), ("AAA", [1, 3, 2]), ("aaa", [0, 0, 0])],
)
def test_symbol_filter_is_optional_and_case_sensitive(logs, signals, symbol, counts):
    panel_dfs = [
        serving.symbol_snapshot(signals, symbol),
        panels.prediction_history(logs[0], symbol, today=make_date("02-01")),
        panels.recent_metrics(logs[1], symbol),
    ]
    assert [panel.count() for panel in panel_dfs] == counts


def test_panels_filter_by_symbol_or_return_latest_rows_overall(spark, messy_dir):
    raw = read_raw_tables(spark, messy_dir)
    articles = facts.article_fact(raw.news)
    earnings = facts.earnings_fact(raw.earnings)
    all_symbols_news = panels.recent_news(articles, today=TODAY)
    assert_rows(
        panels.recent_news(articles, "HOT", today=TODAY),
        all_symbols_news.where("symbol = 'HOT'"),
    )
    latest_timestamps = (
        articles.dropna(subset="symbol")
        .select("published_at")
        .sort("published_at", ascending=False)
    )
    assert_rows(
        panels.recent_news(articles, today=TODAY, per_symbol=False).select(
            "published_at"
        ),
        latest_timestamps.take(200),
    )
    assert_rows(
        panels.recent_earnings(earnings, per_symbol=False).select("place"),
        [(n,) for n in range(1, 161)],
    )


def test_views_reflect_appended_rows_and_tied_metrics_duplicate_signals(
    spark, warehouse, logs, signals
):
    assert publish.publish_serving_views(warehouse).isEmpty()
    warehouse.table(MART, "ml_predictions_daily").append(logs[0])
    warehouse.table(MART, "ml_model_metrics").append(logs[1])
    assert publish.scan(warehouse, "latest_predictions").count() == 4
    assert_rows(publish.scan(warehouse, "vw_predictions_with_qc"), signals)
    warehouse.table(MART, "ml_model_metrics").append(
        table(spark, "ml_model_metrics", METRICS[-1:])
    )
    assert (
        publish.scan(warehouse, "vw_predictions_with_qc")
        .where("symbol = 'CCC'")
        .count()
        == 2
    )


def test_restored_catalog_exposes_marts_and_parameters_prevent_sql_injection(
    spark, warehouse, messy_dir
):
    publish.publish_layers(warehouse, messy_dir)
    reopened = Warehouse(
        spark, warehouse.root.path, "raw_again", "staging_again", "mart_again"
    )
    publish.restore_catalog(reopened)

    def query_symbols(symbol):
        parameters = {"since": make_date("01-01"), "min_articles": 1, "symbol": symbol}
        return {
            row.symbol
            for row in reopened.query(HEAVY_NEWS_TRADING, parameters).collect()
        }

    assert query_symbols("HOT") == {"HOT"} < query_symbols(None) == query_symbols("")
    assert query_symbols("HOT' OR '1' = '1") == set()
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize("query", [dashboard.latest_signals, dashboard.symbol_universe])
def test_symbols_are_sorted(spark, messy_dir, query):
    symbols = [row.symbol for row in query(spark, messy_dir).collect()]
    assert len(set(symbols)) > 5 and symbols == sorted(symbols)


def test_dashboard_panels_return_sorted_rows_from_warehouse(
    spark, warehouse, messy_dir
):
    raw = read_raw_tables(spark, messy_dir)
    publish.publish_serving_views(warehouse)
    request = Dashboard(warehouse, "HOT", TODAY, days=30, min_auc=0.0)
    assert request.prediction_history().isEmpty()
    nightly.import_history(warehouse, messy_dir, publish.LOG_NAMES)
    publish.publish_article_fact(warehouse, raw.news)
    publish.publish_earnings_fact(warehouse, raw.earnings)

    sort_keys = (
        "total_symbols",
        "place",
        "symbol",
        "symbol",
        "date",
        "run_number",
        "place",
        "place",
    )
    for panel, sort_key in zip(PANELS, sort_keys, strict=True):
        rows = getattr(request, panel)().collect()
        assert rows and [row[sort_key] for row in rows] == sorted(
            row[sort_key] for row in rows
        )
        assert panel in PANELS[:3] or {row.symbol for row in rows} == {"HOT"}
    # Simulate a SQL injection attempt.
    assert Dashboard(warehouse, "' OR ''='", TODAY).recent_news().isEmpty()
