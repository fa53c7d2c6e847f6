"""Tests for jobs that process historical data: nightly upserts, backfills, split adjustment and sentiment models."""

import json

from closecall.models.headlines import fit_headline_model, score_headlines
from closecall.operators.responses import FEEDS, PRICES
from closecall.plans import context, nightly, publish
from closecall.plans.backfill import backfill_signals
from closecall.plans.training import RunSettings
from closecall.schemas import RAW_TABLE_NAMES
from closecall.sources.warehouse import MART, RAW
from tests.support import (
    article,
    assert_rows,
    make_datetime,
    make_bar,
    make_date,
    to_epoch_seconds,
    make_response,
    stop_before_commit,
    table,
)

JANUARY_BARS = [
    make_bar(symbol, f"01-{day:02d}", 10 + day % 3)
    for symbol in "AB"
    for day in range(1, 29)
]


def with_january_bars(spark, warehouse):
    for name, rows in zip(RAW_TABLE_NAMES, (JANUARY_BARS, [], [])):
        warehouse.table(RAW, name).append(table(spark, name, rows))


def test_null_close_update_removes_feature_row_and_nightly_rerun_is_idempotent(
    spark, warehouse
):
    def run_nightly(run_date, *price_responses):
        landing_dfs = {
            feed: table(
                spark, feed.landing_table, price_responses if feed is PRICES else []
            )
            for feed in FEEDS
        }
        return nightly.incremental_signals(
            warehouse, landing_dfs, RunSettings(make_datetime(run_date, 22))
        )

    with_january_bars(spark, warehouse)
    run_nightly("02-01")
    payload = json.dumps(
        dict.fromkeys("ohlcv", [None])
        | {"t": [to_epoch_seconds(make_datetime("01-28", 5))]}
    )
    null_close_response = make_response(1, "A", payload, make_datetime("02-02", 22))
    with stop_before_commit("features_daily"):
        run_nightly("02-02", null_close_response)
    for _ in range(2):
        signals_df = run_nightly("02-02", null_close_response)
    assert_rows(signals_df.select("symbol", "n_rows"), [("A", 27), ("B", 28)])
    prediction_counts_df = warehouse.query(
        "SELECT symbol, count(*) FROM ml_predictions_daily GROUP BY symbol"
    )
    assert_rows(prediction_counts_df, [("A", 1), ("B", 2)])
    assert_rows(
        warehouse.query("SELECT count(*), count(close) FROM current_prices"), [(56, 55)]
    )


def test_backfill_recovers_from_failure_between_log_writes_without_duplicates(
    spark, warehouse
):
    with_january_bars(spark, warehouse)
    existing_metrics = {
        "trained_at": make_datetime("01-21", 3),
        "symbol": "Z",
        "n_rows": 1,
        "model_version": "v2",
    }
    warehouse.table(MART, "ml_model_metrics").append(
        table(spark, "ml_model_metrics", [existing_metrics])
    )
    warehouse.table(MART, "ml_predictions_daily").create()
    with stop_before_commit("ml_predictions_daily"):
        backfill_signals(warehouse, make_date("01-20"), make_date("01-22"))
    assert backfill_signals(warehouse, make_date("01-20"), make_date("01-22")).isEmpty()

    metrics_df, predictions_df = (
        publish.scan(warehouse, name) for name in publish.LOG_NAMES
    )
    backfilled_rows = [
        (make_datetime(f"01-{day}", 22), symbol, day)
        for symbol in "AB"
        for day in (20, 22)
    ]
    assert_rows(
        metrics_df.select("trained_at", "symbol", "n_rows"),
        [*backfilled_rows, (make_datetime("01-21", 3), "Z", 1)],
    )
    assert_rows(
        predictions_df.selectExpr("inserted_at", "symbol", "day(date)"), backfilled_rows
    )


def test_split_detection_ignores_bad_ticks_long_halts_and_crashes(spark, warehouse):
    closes = {
        "split": (90, 92, 46, 45, 180),
        "tick": (90, 92, 46, 91, 90),
        "crash": (90, 90, 36, 35, 34),
    }
    bars = [
        make_bar(symbol, f"01-0{day}", close)
        for symbol, series in closes.items()
        for day, close in enumerate(series, 1)
    ]
    bars += [make_bar("halt", "01-01", 90), make_bar("halt", "02-01", 45)]
    adjusted_df = context.publish_adjusted_prices(
        warehouse, table(spark, "raw_prices", bars)
    ).read()
    assert_rows(
        warehouse.scan(MART, "stock_splits"),
        [("split", make_date("01-03"), 2.0), ("split", make_date("01-05"), 0.25)],
    )
    series = adjusted_df.where("symbol = 'split'").sort("date").collect()
    assert [row.adj_close for row in series] == [180, 184, 184, 180, 180]


def test_publish_sentiment_uses_saved_model_when_available(spark, warehouse):
    # These headlines and labels are synthetic.
    label_by_headline = {"zorp": 1, "zorp it": 1, "blick": -1, "it": 0, "ZORP!": 1}
    labels = [
        {
            "label_id": label_id,
            "headline": headline,
            "label": label,
            "labelled_at": make_datetime(f"01-0{label_id}"),
        }
        for label_id, (headline, label) in enumerate(label_by_headline.items(), 1)
    ]
    news_df = table(
        spark,
        "raw_news",
        [
            article("A", make_datetime("01-02"), " Zorp zorp"),
            article("A", make_datetime("01-03"), None),
        ],
    )
    assert_rows(
        context.publish_sentiment(warehouse, news_df).read().select("mean_sentiment"),
        [(0.0,), (None,)],
    )

    context.train_sentiment(
        warehouse,
        table(spark, "headline_labels", labels),
        make_date("01-05"),
        RunSettings(),
    )
    assert_rows(
        warehouse.query("SELECT accuracy, n_held_out FROM ml_sentiment_metrics"),
        [(1.0, 1)],
    )
    context.publish_sentiment(warehouse, news_df)
    assert_rows(
        warehouse.query("SELECT sentiment > 0.5 FROM fct_news_sentiment"),
        [(True,), (None,)],
    )


def test_headline_model_never_predicts_unseen_class(spark):
    labels_df = table(
        spark, "headline_labels", [{"label_id": 1, "headline": "words", "label": -1}]
    )
    headlines_df = table(
        spark, "raw_news", [article("A", None, "words"), article("A", None, "42")]
    )
    assert_rows(
        score_headlines(headlines_df, fit_headline_model(labels_df)),
        [("words", -1.0, -1), ("42", -1.0, -1)],
    )
    assert_rows(
        score_headlines(headlines_df, fit_headline_model(labels_df.limit(0))),
        [("words", 0.0, 0), ("42", 0.0, 0)],
    )
