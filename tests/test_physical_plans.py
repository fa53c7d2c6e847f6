"""Test physical plan properties that cannot be verified from query results on small datasets."""

import re

import pytest
from pyspark.sql import functions as F

from closecall.models.dataset import training_window
from closecall.operators.facts import enrich_closes
from closecall.operators.features import daily_features
from closecall.operators.sentiment import daily_sentiment, scored_articles
from closecall.operators.serving import predictions_with_qc
from closecall.plans import nightly, publish
from closecall.plans.dashboard import Dashboard
from closecall.queries import (
    RUN_TIME,
    dashboard,
    evaluation,
    market,
    marts,
    modelling,
    quality,
)
from closecall.sources.inputs import read_input, read_raw_tables
from tests.support import get_query_plan, settings


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


def headline_sentiment(spark, data_dir):
    return daily_sentiment(scored_articles(read_input(spark, data_dir, "raw_news")))


def by_name(query):
    return query.__name__


@pytest.mark.parametrize(
    "query",
    [
        dashboard.auc_filter_sweep,
        dashboard.point_in_time_qc,
        evaluation.prediction_outcomes,
        evaluation.signal_coverage,
        evaluation.threshold_sweep,
        market.earnings_carry_forward,
        market.earnings_reaction,
        market.explain_price_moves,
        headline_sentiment,
        market.news_by_trading_day,
        modelling.chronological_split,
        modelling.eligible_symbols,
        quality.unmatched_events,
    ],
    ids=by_name,
)
def test_range_and_as_of_joins_avoid_nested_loops_and_python_udfs(
    spark, data_dir, query
):
    plan = get_query_plan(query(spark, data_dir))
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoop", "Python", "InPandas")
        if operator in plan
    ]


def test_feature_mart_prunes_unused_columns(spark, data_dir):
    plan = get_query_plan(daily_features(read_raw_tables(spark, data_dir)))
    assert not [
        column for column in ("raw_payload", "headline", "volume") if column in plan
    ]


@pytest.mark.parametrize(
    "query",
    [marts.fct_prices_daily, dashboard.point_in_time_qc, modelling.chronological_split],
    ids=by_name,
)
def test_window_functions_share_one_shuffle(spark, data_dir, query):
    assert (
        get_query_plan(query(spark, data_dir)).count("Exchange hashpartitioning") == 1
    )


def test_selecting_only_keys_prunes_window_operators(spark, data_dir):
    keys = enrich_closes(read_raw_tables(spark, data_dir).prices, hot=None).select(
        "symbol", "date"
    )
    assert "Window" not in get_query_plan(keys)


@pytest.mark.parametrize(
    "query",
    [dashboard.recent_news, dashboard.recent_earnings, dashboard.metric_trend],
    ids=by_name,
)
def test_panels_apply_window_group_limit_before_shuffle(spark, data_dir, query):
    pre_shuffle_plan = get_query_plan(query(spark, data_dir)).rpartition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_symbol_and_date_filters_are_pushed_down(spark, data_dir):
    pushed_filters = get_query_plan(
        dashboard.recent_news(spark, data_dir, "AAA")
    ).rpartition("PushedFilters")[2]
    assert (
        "EqualTo(symbol,AAA)" in pushed_filters
        and "GreaterThanOrEqual(published_at" in pushed_filters
    )


def test_training_fits_each_model_once(spark, data_dir):
    assert (
        get_query_plan(modelling.train_per_symbol(spark, data_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_feature_mart_shuffles_bars_once(spark, data_dir):
    plan = get_query_plan(daily_features(read_raw_tables(spark, data_dir)))
    # One shuffle for bars, two for articles (daily counts, then by symbol) and one for earnings.
    assert plan.count("Exchange hashpartitioning") == 4


def test_time_range_filters_prune_older_warehouse_partitions(
    spark, warehouse, messy_dir
):
    raw = read_raw_tables(spark, messy_dir)
    publish.publish_features(warehouse, raw)
    publish.publish_article_fact(warehouse, raw.news)
    nightly.import_history(warehouse, messy_dir, ["ml_predictions_daily"])
    request = Dashboard(warehouse, today=RUN_TIME.date())
    train_df = training_window(
        publish.scan(warehouse, "features_daily", with_periods=True)
    )
    for df in (train_df, request.prediction_history(), request.recent_news()):
        assert re.search(
            r"PartitionFilters: \[[^\]]*period_end#\d+ >= ", get_query_plan(df)
        )


def test_skewed_metrics_join_is_distributed_across_tasks(spark, tmp_path):
    symbol = (
        F.when(F.col("id") % 3 == 0, "HOT")
        .otherwise(F.col("id").cast("string"))
        .alias("symbol")
    )
    log_df = spark.range(0, 60_000, 1, 8).select(
        symbol, F.expr("id AS n_rows"), F.expr("'v1' AS model_version")
    )
    time_columns = dict.fromkeys(
        ("trained_at", "inserted_at", "date"), F.lit(RUN_TIME.date())
    )
    log_df = log_df.withColumns(
        time_columns
        | dict.fromkeys(
            ("auc", "accuracy", "p_up", "pred_label"), F.col("n_rows") / 7e4
        )
    )
    log_df.write.parquet(str(tmp_path / "log"))
    log_df = spark.read.parquet(str(tmp_path / "log"))
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        signals = (
            predictions_with_qc(log_df, log_df)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert signals[signals.symbol == "HOT"].task.value_counts().max() <= 10_000
