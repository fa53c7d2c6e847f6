"""Tests for the feature mart: a hand-computed sample week, quality checks and incremental updates."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from closecall.functions.times import time_literal
from closecall.operators import features
from closecall.operators.facts import earnings_fact, price_fact
from closecall.operators.features import daily_features
from closecall.operators.quality import QualityError
from closecall.operators.versions import deduplicate_raw_tables
from closecall.plans import checks, publish
from closecall.plans.incremental import IncrementalFeatures
from closecall.queries import marts_sql, quality_sql
from closecall.schemas import RAW_TABLE_NAMES, RawTables
from closecall.sources.inputs import read_raw_tables
from closecall.sources.tables import KeyedTable
from closecall.sources.warehouse import RAW
from tests.support import (
    NAN,
    article,
    assert_matches_sql,
    assert_rows,
    make_datetime,
    make_bar,
    make_date,
    list_warehouse_files,
    get_query_plan,
    report,
    stop_before_commit,
    table,
    write_data_dir,
)

CLOSES = {
    "01-02": 100,
    "01-03": 110,
    "01-04": 99,
    "01-05": 99,
    "01-08": 108.9,
    "01-09": 120,
    "01-10": 90,
}
BARS = [make_bar("AAA", date, close) for date, close in CLOSES.items()]
NEWS = [
    article("AAA", make_datetime(date, 9))
    for date in ["01-02"] * 2 + ["01-03"] + ["01-06"] * 3 + ["01-09"]
]
REPORTS = [report("AAA", "01-04", 1.5, 1.2), report("AAA", "01-07", surprise=7.5)]


def make_raw_tables(spark, prices=(), news=(), earnings=()):
    return RawTables(
        *[
            table(spark, name, rows)
            for name, rows in zip(RAW_TABLE_NAMES, (prices, news, earnings))
        ]
    )


def test_daily_features_match_hand_computed_values(spark):
    expected = [
        (make_date("01-02"), 100.0, None, None, None, 2, 2, None, 1),
        (make_date("01-03"), 110.0, 0.1, None, 0.1, 1, 3, None, 0),
        (make_date("01-04"), 99.0, -0.1, None, 0.1, 0, 0, 25.0, 0),
        (make_date("01-05"), 99.0, 0.0, None, 0.066667, 0, 0, None, 1),
        (make_date("01-08"), 108.9, 0.1, None, 0.075, 0, 0, None, 1),
        (make_date("01-09"), 120.0, 0.101928, 0.2, 0.080386, 1, 5, None, 0),
        (make_date("01-10"), 90.0, -0.25, -0.181818, 0.108655, 0, 0, None, 0),
    ]
    assert_rows(
        daily_features(make_raw_tables(spark, BARS, NEWS, REPORTS)).drop("symbol"),
        expected,
        tolerance=1e-6,
    )


def test_bar_with_multiple_reports_labels_only_last_row_up(spark):
    reports = [
        report("AAA", "01-02", surprise=surprise) for surprise in (None, 1.0, None)
    ]
    first_day_df = daily_features(make_raw_tables(spark, BARS, [], reports)).where(
        "close = 100"
    )
    assert_rows(
        first_day_df.select("surprise_pct", "label_up_next_day"),
        [(1.0, 0), (None, 0), (None, 1)],
    )


def test_earnings_surprise_is_supplied_or_computed_from_signed_consensus(spark):
    cases = {
        (2.0, 1.0, 7.5): 7.5,
        (2.0, 1.0, 0.0): 0.0,
        (1.5, 1.2, NAN): 25.0,
        (-0.5, -1.0, None): -50.0,
        (1.0, 0.0, None): None,
        (1.0, None, None): None,
        (None, 1.0, None): None,
    }
    fact_df = earnings_fact(
        table(
            spark, "raw_earnings", [report("A", "01-04", *inputs) for inputs in cases]
        )
    )
    assert_rows(
        fact_df.drop("symbol", "date"),
        [(*inputs[:2], surprise) for inputs, surprise in cases.items()],
    )


def test_zero_or_missing_close_yields_null_return(spark):
    bars = [
        make_bar("A", f"01-0{day}", close)
        for day, close in enumerate([0.0, 10.0, NAN, 10.0, 5.0], start=1)
    ]
    fact_df = price_fact(table(spark, "raw_prices", bars))
    assert [row.ret_d1 for row in fact_df.sort("date").collect()] == [None] * 4 + [-0.5]


def test_price_fact_has_no_lookahead(spark):
    earlier_df = price_fact(table(spark, "raw_prices", BARS)).where(
        F.col("date") < make_date("01-10")
    )
    assert_rows(earlier_df, price_fact(table(spark, "raw_prices", BARS[:-1])))


@pytest.mark.parametrize(
    ("added", "failures"),
    [
        ({"news": NEWS[:1]}, []),
        (
            {"prices": BARS[:1]},
            [("stg_prices", "symbol,trade_time"), ("features_daily", "symbol,date")],
        ),
        (
            {"prices": [make_bar("AAA", "01-02", 1, hour=6)]},
            [("features_daily", "symbol,date")],
        ),
        ({"earnings": REPORTS[:1]}, [("features_daily", "symbol,date")]),
        (
            {"news": [article("AAA", None)]},
            [("stg_news", "published_at"), ("fct_news_daily", "date")],
        ),
    ],
    ids=[
        "repeated article",
        "repeated bar",
        "second bar",
        "repeated report",
        "undated article",
    ],
)
def test_bad_records_fail_only_expected_checks(spark, added, failures):
    base_rows = {"prices": BARS, "news": NEWS, "earnings": REPORTS}
    raw = make_raw_tables(
        spark, **{feed: rows + added.get(feed, []) for feed, rows in base_rows.items()}
    )
    check_result = checks.check_unpublished(raw)
    assert_rows(
        check_result.report.where("failures = 1").select("relation", "column_names"),
        failures,
    )
    assert check_result.report.where("passed").count() == 16 - len(failures)
    assert check_result.allows_training == (not failures)


def test_join_fan_out_fails_unique_key_check(spark, monkeypatch):
    join_news = features.join_news
    monkeypatch.setattr(
        features,
        "join_news",
        lambda bars, news, hot: join_news(bars, news.unionAll(news), hot),
    )
    report_df = checks.check_unpublished(
        make_raw_tables(spark, BARS, NEWS, REPORTS)
    ).report
    assert_rows(
        report_df.where("NOT passed").select("relation", "check_name"),
        [("features_daily", "unique")],
    )


def test_only_mart_failures_block_training(spark):
    raw = make_raw_tables(spark, BARS * 2)
    staging_result = checks.check_unpublished(raw, ["staging"])
    assert staging_result.allows_training and staging_result.report.count() == 7
    with pytest.raises(
        QualityError, match=r"unique\(symbol,date\) on features_daily: 7"
    ) as exc_info:
        checks.check_unpublished(raw, ["mart"]).enforce()
    assert exc_info.value.report.count() == 9


def test_publish_layers_is_idempotent(warehouse, messy_dir):
    for _ in range(2):
        publish.publish_layers(warehouse, messy_dir)
    for relation, sql in marts_sql.PUBLISHED_RELATIONS.items():
        assert_matches_sql(
            publish.scan(warehouse, relation).drop("next_close"), sql, messy_dir
        )
    assert_matches_sql(
        checks.check_published(warehouse).report, quality_sql.CHECK_RESULTS, messy_dir
    )


def test_quarantine_preserves_all_input_rows(spark, warehouse, messy_dir):
    prices_df = read_raw_tables(spark, messy_dir).prices
    valid_table, invalid_table = checks.quarantine_invalid_bars(warehouse, prices_df)
    assert_rows(
        valid_table.read().union(invalid_table.read().drop("reason")), prices_df
    )


def test_out_of_order_increments_with_failure_and_replay_match_full_build(
    spark, warehouse, messy_dir
):
    raw = read_raw_tables(spark, messy_dir)
    increments = [
        raw.where(F.dayofmonth("load_ts") % 3 == remainder) for remainder in range(3)
    ]
    IncrementalFeatures(warehouse).apply(increments[0])
    with stop_before_commit("features_daily"):
        IncrementalFeatures(warehouse).apply(increments[1])
    for increment in (increments[1], increments[2], increments[0]):
        IncrementalFeatures(warehouse).apply(increment)
    assert_matches_sql(
        IncrementalFeatures(warehouse).read(),
        marts_sql.RESOLVED_FEATURE_MART,
        messy_dir,
    )


def test_late_arriving_rows_in_sparse_series_match_full_build(
    spark, warehouse, tmp_path
):
    rng = random.Random(4)
    tables = {name: [] for name in RAW_TABLE_NAMES}

    def append_random_row(table_name, symbol, load_ts):
        date = str(make_date("2022-01-01") + dt.timedelta(days=5 * rng.randrange(140)))
        row_by_table = {
            "raw_prices": make_bar(symbol, date, rng.randrange(50, 60)),
            "raw_news": article(symbol, make_datetime(date, rng.choice([0, 23]))),
            "raw_earnings": report(symbol, date, surprise=rng.random()),
        }
        tables[table_name].append(row_by_table[table_name] | {"load_ts": load_ts})

    for symbol in map(str, range(200)):
        for table_name, row_limit in zip(RAW_TABLE_NAMES, (120, 20, 6)):
            for _ in range(rng.randrange(row_limit)):
                append_random_row(table_name, symbol, make_datetime("01-01"))
        for load_ts in (make_datetime("02-01"), make_datetime("03-01")):
            append_random_row(rng.choice(RAW_TABLE_NAMES), symbol, load_ts)

    data_dir = write_data_dir(tmp_path, **tables)
    mart = IncrementalFeatures(warehouse)
    for load_ts in (
        make_datetime("01-01"),
        make_datetime("02-01"),
        make_datetime("03-01"),
    ):
        mart.apply(
            read_raw_tables(spark, data_dir).where(
                F.col("load_ts") == time_literal(load_ts)
            )
        )
    assert_matches_sql(mart.read(), marts_sql.RESOLVED_FEATURE_MART, data_dir)


def test_correction_rewrites_only_affected_partitions(spark, warehouse):
    dates = [
        str(make_date("2023-01-01") + dt.timedelta(days=offset))
        for offset in range(365)
    ]
    late_load = {"load_ts": make_datetime("03-01")}
    bars = [make_bar("A", date, 50 + i % 7) for i, date in enumerate(dates)] + [
        make_bar("A", "2023-08-01", 99, **late_load)
    ]
    news = [
        article("A", make_datetime(date))
        for date in (
            "2023-01-05",
            "2023-02-05",
            "2023-04-05",
            "2023-07-05",
            "2023-07-06",
        )
    ]
    raw = make_raw_tables(
        spark, bars, [*news, article("A", make_datetime("2023-08-05"), **late_load)]
    )

    mart = IncrementalFeatures(warehouse)
    mart.apply(raw.where(F.month("load_ts") < 3))
    initial_files = set(mart.read().inputFiles())
    mart.apply(raw.where(F.month("load_ts") == 3))
    assert mart.last_load == make_datetime("03-01")
    assert_rows(mart.read(), daily_features(deduplicate_raw_tables(raw)))
    # July is also rewritten because the label on its last row depends on the corrected close.
    rewritten_partitions = {
        path.split("period_end=")[1][:7]
        for path in set(mart.read().inputFiles()) - initial_files
    }
    assert rewritten_partitions == {"2023-07", "2023-08"}


def test_catch_up_applies_new_rows_with_earlier_or_equal_load_ts(spark, warehouse):
    price_load = {"load_ts": make_datetime("02-01", 22, 5)}
    loads = [
        (
            "raw_prices",
            [
                make_bar("A", "01-02", 10, **price_load),
                make_bar("A", "01-04", 12, **price_load),
            ],
        ),
        (
            "raw_news",
            [article("A", make_datetime("01-04"), load_ts=make_datetime("02-01", 22))],
        ),
        ("raw_prices", [make_bar("A", "01-03", 9, **price_load)]),
    ]
    for name, rows in loads:
        warehouse.table(RAW, name).append(table(spark, name, rows))
        IncrementalFeatures(warehouse).catch_up()
    raw = RawTables(*[warehouse.scan(RAW, name) for name in RAW_TABLE_NAMES])
    assert_rows(
        publish.scan(warehouse, "features_daily"),
        daily_features(deduplicate_raw_tables(raw)),
    )

    files_before = list_warehouse_files(warehouse)
    IncrementalFeatures(warehouse).catch_up()
    assert list_warehouse_files(warehouse) == files_before


def test_restate_handles_deleted_bars(spark, warehouse):
    rng = random.Random(6)
    mart = IncrementalFeatures(warehouse)
    all_keys = [
        (symbol, make_date("2023-01-01") + dt.timedelta(days=offset))
        for symbol in "ABCDEFGH"
        for offset in range(90)
    ]
    closes = {key: rng.randrange(50, 60) for key in all_keys}
    news = [
        article(symbol, make_datetime(str(date)))
        for symbol, date in rng.sample(all_keys, 40)
    ]

    def make_snapshot(keys):
        bars = [
            make_bar(symbol, str(date), closes[symbol, date]) for symbol, date in keys
        ]
        return make_raw_tables(
            spark,
            bars,
            [
                row
                for row in news
                if (row["symbol"], row["published_at"].date()) in keys
            ],
        )

    mart.restate(make_snapshot(all_keys), None, make_datetime("01-01"))
    for _ in range(3):
        changed_keys = rng.sample(all_keys, 24)
        closes |= {key: rng.choice([None, None, 55]) for key in changed_keys}
        mart.restate(
            make_snapshot(changed_keys),
            spark.createDataFrame(changed_keys, "symbol string, date date"),
            make_datetime("01-02"),
        )
    assert_rows(
        mart.read(), daily_features(deduplicate_raw_tables(make_snapshot(all_keys)))
    )


def test_initial_build_shuffles_bars_once_without_joins(spark, warehouse, monkeypatch):
    original_replace = KeyedTable.replace
    query_plans = []

    def replace_spy(keyed_table, rows, mark):
        query_plans.append(get_query_plan(rows))
        return original_replace(keyed_table, rows, mark)

    monkeypatch.setattr(KeyedTable, "replace", replace_spy)
    raw = make_raw_tables(spark, BARS * 2, NEWS * 2, REPORTS * 2)
    mart = IncrementalFeatures(warehouse)
    mart.apply(raw)
    assert_rows(mart.read(), daily_features(deduplicate_raw_tables(raw)))
    # The second shuffle comes from the article count aggregation.
    assert (
        query_plans[0].count("Exchange hashpartitioning") == 2
        and "Join" not in query_plans[0]
    )


def test_incremental_updates_deduplicate_skewed_symbols(spark, warehouse, tiny_groups):
    raw = make_raw_tables(
        spark, [*BARS * 3, *[make_bar("RARE", "01-02", 5)] * 2], NEWS * 2, REPORTS * 3
    )
    mart = IncrementalFeatures(warehouse)
    for _ in range(2):
        mart.apply(raw)
    assert_rows(mart.read(), daily_features(deduplicate_raw_tables(raw)))
