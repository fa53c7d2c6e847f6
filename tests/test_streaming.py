"""Streaming output must be up to date after each batch and recover from a failure at any commit, in any arrival order."""

import json
import random
from pathlib import Path

import pytest

from closecall.models.per_symbol import fit_models, split_features
from closecall.queries import dashboard_sql, streams_sql
from closecall.sources.inputs import read_input
from closecall.streaming import news, prices, signals
from closecall.streaming.replay import replay
from tests import model_expectations
from tests.messy import generate_messy_tables
from tests.support import (
    article,
    assert_matches_sql,
    assert_rows,
    make_datetime,
    make_bar,
    make_date,
    make_response,
    stop_before_commit,
    table,
    write_data_dir,
)

# (job class, reference SQL for its output, tables each batch writes in commit order)
JOBS = [
    (
        prices.IngestPrices,
        streams_sql.LATEST_LANDED_BARS,
        ["quarantined_current_prices", "current_prices"],
    ),
    (
        prices.PriceFeatures,
        streams_sql.LATEST_PRICE_FEATURES,
        ["latest_price_features"],
    ),
    (
        prices.QualityMonitor,
        streams_sql.BAR_KEY_VIOLATIONS_PER_LOAD,
        ["price_load_quality", "bar_originals"],
    ),
    (news.IngestNews, streams_sql.DISTINCT_LANDED_ARTICLES, ["article_feed"]),
    (news.NewsDaily, streams_sql.DATED_NEWS_COUNTS, ["news_daily"]),
    (news.NewsBursts, streams_sql.NEWS_BURSTS, ["burst_articles", "news_bursts"]),
    (signals.SignalsWithQc, dashboard_sql.SIGNALS, ["newest_predictions", "signals"]),
    (signals.HitRates, streams_sql.DAILY_SCORECARD, ["hit_rates", "daily_closes"]),
]


def split_into_two_deliveries(input_names):
    """Shuffle each input's messy rows and split them into two deliveries. One symbol appears only in the first."""
    tables = generate_messy_tables()
    shuffled = {
        name: random.Random(2).sample(tables[name], len(tables[name]))
        for name in input_names
    }
    first, second = ({name: [] for name in input_names} for _ in range(2))
    for name, rows in shuffled.items():
        for index, row in enumerate(rows):
            (first if index % 2 or row["symbol"] == "AAA" else second)[name].append(row)
    return first, second


def write_landing_files(spark, landing_dir, tables):
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.parquet(
            f"{landing_dir}/{name}", mode="append"
        )


def remove_last_checkpoint_commit(warehouse, job):
    """Simulate a failure after the last batch wrote its output but before Spark committed it to the checkpoint."""
    commits_dir = Path(
        warehouse.root.path_of("checkpoints", job.name, "commits").removeprefix("file:")
    )
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "sql", "commits"), JOBS, ids=[job.name for job, _, _ in JOBS]
)
def test_stream_stays_up_to_date_and_recovers_from_failures(
    spark, warehouse, messy_dir, tmp_path, job, sql, commits
):
    def run_job():
        job(warehouse).start(landing_dir).awaitTermination()

    landing_dir = str(tmp_path / "landing")
    first, second = split_into_two_deliveries(job.inputs)
    write_landing_files(spark, landing_dir, first)
    run_job()
    assert_matches_sql(
        job(warehouse).read(), sql, write_data_dir(tmp_path / "so_far", **first)
    )

    write_landing_files(spark, landing_dir, second)
    for table_name in commits:
        with stop_before_commit(table_name):
            run_job()
    run_job()
    remove_last_checkpoint_commit(warehouse, job)
    run_job()
    assert_matches_sql(job(warehouse).read(), sql, messy_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [entry[:2] for entry in JOBS[-2:]],
    ids=[job.name for job, _, _ in JOBS[-2:]],
)
@pytest.mark.parametrize("leader", [0, 1])
def test_input_streams_can_arrive_in_either_order(
    spark, warehouse, messy_dir, tmp_path, job, sql, leader
):
    input_names = list(job.inputs)
    write_landing_files(spark, tmp_path, dict.fromkeys(input_names, []))
    for name in (input_names[leader], input_names[1 - leader]):
        write_landing_files(spark, tmp_path, {name: generate_messy_tables()[name]})
        job(warehouse).start(str(tmp_path)).awaitTermination()
    assert_matches_sql(job(warehouse).read(), sql, messy_dir)


def test_feature_rows_are_scored_exactly_once_across_restart(
    spark, warehouse, messy_dir, tmp_path
):
    features_df = read_input(spark, messy_dir, "training_features")
    job = signals.ScoreFeatures(warehouse, fit_models(split_features(features_df)))
    for delivery in split_into_two_deliveries(job.inputs):
        write_landing_files(spark, tmp_path, delivery)
    job.start(str(tmp_path), max_files=1).awaitTermination()
    remove_last_checkpoint_commit(warehouse, job)
    job.start(str(tmp_path)).awaitTermination()
    model_expectations.stream_score_features(job.read(), messy_dir)


def test_restarted_replay_does_not_duplicate_landing_files(
    spark, warehouse, messy_dir, tmp_path
):
    tables = {"raw_prices": read_input(spark, messy_dir, "raw_prices")}
    with stop_before_commit("bar_originals"):
        replay(prices.QualityMonitor(warehouse), tables, str(tmp_path))
    report_df = replay(prices.QualityMonitor(warehouse), tables, str(tmp_path))
    assert_matches_sql(report_df, streams_sql.BAR_KEY_VIOLATIONS_PER_LOAD, messy_dir)
    assert len(list(tmp_path.glob("raw_prices/*"))) == 3


@pytest.mark.parametrize(
    ("job", "undated_body", "output"),
    [
        (
            prices.IngestPrices,
            json.dumps(dict.fromkeys("tohlcv", [None])),
            "current_prices",
        ),
        (news.IngestNews, "[{}]", "article_feed"),
    ],
    ids=["prices", "news"],
)
def test_retried_batch_does_not_duplicate_quarantined_rows(
    spark, warehouse, tmp_path, job, undated_body, output
):
    # The truncated response body is synthetic.
    (input_name,) = job.inputs
    write_landing_files(
        spark,
        tmp_path,
        {
            input_name: [
                make_response(1, "A", undated_body),
                make_response(2, "A", undated_body[:-1]),
            ]
        },
    )
    job(warehouse).start(str(tmp_path)).awaitTermination()
    remove_last_checkpoint_commit(warehouse, job)
    job(warehouse).start(str(tmp_path)).awaitTermination()
    assert job(warehouse).read().isEmpty()
    assert_rows(warehouse.quarantine(output).read().select("payload_id"), [(1,)])
    assert_rows(
        warehouse.quarantine(input_name).read().select("payload_id", "reason"),
        [(2, "malformed")],
    )


def run_deliveries(spark, job, landing_dir, *deliveries):
    for delivery in deliveries:
        write_landing_files(spark, landing_dir, delivery)
        job.start(str(landing_dir)).awaitTermination()
    return job.read()


def test_late_article_merges_bursts_across_partitions(spark, warehouse, tmp_path):
    timestamps = [
        make_datetime("2023-12-31", 23),
        make_datetime("01-01", 0),
        make_datetime("01-01", 2),
        make_datetime("01-01", 3, 0, 1),
    ]
    initial_articles = [article("A", ts) for ts in timestamps]
    late_articles = [article("A", make_datetime("01-01", 1))]
    bursts_df = run_deliveries(
        spark,
        news.NewsBursts(warehouse),
        tmp_path,
        {"raw_news": initial_articles},
        {"raw_news": late_articles},
    )
    assert_rows(bursts_df, [("A", timestamps[0], timestamps[2], 4)])


def test_late_articles_update_rolling_counts_in_later_partitions(
    spark, warehouse, tmp_path
):
    initial_articles = [
        article("A", make_datetime(date))
        for date in ("01-05", "05-05", "08-05", "11-05")
    ] + [article("B", make_datetime("05-05"))]
    late_articles = [article("A", make_datetime("02-05"))] * 10
    daily_counts_df = run_deliveries(
        spark,
        news.NewsDaily(warehouse),
        tmp_path,
        {"raw_news": initial_articles},
        {"raw_news": late_articles},
    )
    assert [
        row.articles_3d for row in daily_counts_df.sort("symbol", "date").collect()
    ] == [1, 11, 12, 12, 3, 1]


def test_first_close_after_long_trading_halt_resolves_pending_prediction(
    spark, warehouse, tmp_path
):
    up_prediction = {
        "symbol": "A",
        "date": make_date("01-05"),
        "p_up": 0.9,
        "model_version": "v1",
        "inserted_at": make_datetime("01-05"),
    }
    before_halt = {
        "ml_predictions_daily": [up_prediction],
        "raw_prices": [make_bar("A", "01-05", 10), make_bar("B", "09-04", 10)],
    }
    after_halt = {"raw_prices": [make_bar("A", "09-05", 11)]}
    scorecard_df = run_deliveries(
        spark, signals.HitRates(warehouse), tmp_path, before_halt, after_halt
    )
    assert_rows(scorecard_df, [("v1", make_date("01-05"), 1, 1)])


def test_scorecard_recomputes_only_symbols_in_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    prediction = {
        "date": make_date("01-04"),
        "p_up": 0.9,
        "model_version": "v1",
        "inserted_at": make_datetime("01-04"),
    }
    bars = [
        make_bar(symbol, f"01-0{day}", day)
        for symbol in "ABCDEFGH"
        for day in range(1, 6)
    ]
    history = {
        "ml_predictions_daily": [
            prediction | {"symbol": symbol} for symbol in "ABCDEFGH"
        ],
        "raw_prices": bars,
    }
    run_deliveries(spark, signals.HitRates(warehouse), tmp_path, history)

    original_resolve = signals.resolved_predictions
    recomputed_keys = set()

    def resolve_spy(predictions_df, closes_df):
        recomputed_keys.update(map(tuple, closes_df.select("symbol", "date").collect()))
        return original_resolve(predictions_df, closes_df)

    monkeypatch.setattr(signals, "resolved_predictions", resolve_spy)
    correction = {
        "raw_prices": [make_bar("A", "01-05", 1, load_ts=make_datetime("03-01"))]
    }
    assert_rows(
        run_deliveries(spark, signals.HitRates(warehouse), tmp_path, correction),
        [("v1", make_date("01-04"), 8, 7)],
    )
    assert recomputed_keys == {("A", make_date("01-04")), ("A", make_date("01-05"))}
