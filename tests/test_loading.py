"""Tests for ingestion, resumable loads, upserts and full refreshes. Malformed response bodies are synthetic."""

import datetime as dt
import json
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from closecall.operators.responses import EARNINGS, FEEDS, NEWS, PRICES
from closecall.plans import ingest, nightly, publish
from closecall.plans.incremental import IncrementalFeatures
from closecall.plans.resumable import resume_load
from closecall.plans.upsert import UpsertTable
from closecall.queries import RUN_TIME, loading_sql
from closecall.schemas import BAR_VALUE_COLUMNS, RAW_TABLE_NAMES
from closecall.sources import providers
from closecall.sources.inputs import input_path, read_input
from closecall.sources.warehouse import MART, RAW
from tests.support import (
    article,
    assert_matches_sql,
    assert_rows,
    make_datetime,
    make_date,
    list_warehouse_files,
    make_response,
    stop_before_commit,
    table,
)


def price_body(**arrays):
    return json.dumps({key: [1, 2, 3] for key in "tohlcv"} | arrays)


def make_price_payloads(spark, *bodies):
    return table(
        spark,
        "price_payloads",
        [
            make_response(payload_id, "0700", body)
            for payload_id, body in enumerate(bodies)
        ],
    )


def test_price_audit_reports_first_validation_failure(spark):
    expected = {
        price_body(): ("ok", 3),
        price_body(c=[float("nan"), None, "n/a"]): ("ok", 3),
        price_body(c=[1, 2]): ("uneven", 2),
        price_body(c=[]): ("uneven", 0),
        json.dumps(dict.fromkeys("tohlcv", [])): ("empty", 0),
        price_body(c=None): ("wrong_shape", None),
        price_body(c="[1]"): ("wrong_shape", None),
        price_body(c=""): ("wrong_shape", None),
        price_body().replace('"c"', '"C"'): ("wrong_shape", None),
        f"[{price_body()}]": ("wrong_shape", None),
        "null": ("wrong_shape", None),
        price_body()[:-1]: ("malformed", None),
        price_body() * 2: ("malformed", None),
        price_body(c=[float("inf")]): ("malformed", None),
        price_body(c=[7]).replace("7", "+INF"): ("malformed", None),
        price_body(note="Infinity"): ("ok", 3),
        " ": ("malformed", None),
        "": ("missing", None),
        None: ("missing", None),
    }
    audited = PRICES.audit(make_price_payloads(spark, *expected)).collect()
    assert {row.payload: (row.status, row.n_records) for row in audited} == expected


def test_earnings_audit_reports_first_validation_failure(spark):
    expected = {
        '[{}, null, 3, [1], ""]': ("ok", 5),
        " null\n": ("empty", 0),
        "[]": ("empty", 0),
        '{"error": "limit"}': ("wrong_shape", None),
        '"[1]"': ("wrong_shape", None),
        '""': ("wrong_shape", None),
        '[{"actual": NaN}]': ("malformed", None),
    }
    audited = EARNINGS.audit(make_price_payloads(spark, *expected)).collect()
    assert {row.payload: (row.status, row.n_records) for row in audited} == expected


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_json_envelope_injection_is_quarantined_as_malformed(spark, warehouse, feed):
    valid_body = (
        price_body()
        if feed is PRICES
        else '[{"datetime": 1706800000, "headline": "x"}]'
    )
    suffixes = [
        '],"x":[1',
        '],"x":[',
        f'],"body":[{valid_body}',
        '],"closed":true} <html>',
        "]}}",
        ']},"x":{"y":[',
        ",null",
    ]
    bodies = [valid_body + suffix for suffix in suffixes] + [
        f']}},"parts":{{"body":[{valid_body}',
        f'],"body":[{valid_body}',
    ]
    assert (
        ingest.ingest(warehouse, feed, make_price_payloads(spark, *bodies))
        .read()
        .isEmpty()
    )
    quarantined = (
        warehouse.quarantine(feed.landing_table).read().select("payload", "reason")
    )
    assert_rows(quarantined, [(body, "malformed") for body in bodies])


def test_raw_records_are_stored_verbatim(spark, warehouse):
    records = [
        '{ "headline": "a \\"], {", "huge": 1e400,\n "exact": [0.12345678901234567890123, {"b": "\\\\"}] }',
        json.dumps(json.dumps({"headline": "only text"})),
        json.dumps(
            {"headline": "long", "summary": '\\"' * 200_000, "tags": [[]] * 50_000}
        ),
        "null",
        "-1.50",
    ]
    deeply_nested = '{"headline":"deep","x":' + "[" * 50 + "]" * 50 + "}"
    stored = ingest.ingest(
        warehouse,
        NEWS,
        make_price_payloads(
            spark, f" [ {' , '.join(records)}\n] ", f"[{deeply_nested}]"
        ),
    ).read()
    expected = zip(
        [*records, deeply_nested], ['a "], {', None, "long", None, None, "deep"]
    )
    assert_rows(stored.select("raw_payload", "headline"), expected)


def test_ingest_stores_payload_with_each_bar_and_quarantines_missing_arrays(
    spark, warehouse
):
    body = price_body(c=[float("nan"), "n/a"], v=[7, 8, 9])
    missing_close_body = price_body(c=None)
    stored = ingest.ingest(
        warehouse, PRICES, make_price_payloads(spark, body, missing_close_body)
    ).read()
    assert_rows(
        stored.select("ts", "close", "volume", "raw_payload"),
        [(1, None, 7.0, body), (2, None, 8.0, body)],
    )
    assert_rows(
        warehouse.quarantine("price_payloads").read().select("payload", "reason"),
        [(missing_close_body, "wrong_shape")],
    )


def test_ingest_preserves_unknown_keys_and_filters_by_symbols_and_days_back(
    spark, warehouse
):
    recent = {
        "datetime": 1706659200,
        "headline": " Café 📈\n",
        "meta": {"headline": [1.5, None]},
    }
    body = json.dumps([{"datetime": 1706659199}, recent, {"datetime": 1706832000}])
    responses = table(
        spark,
        "news_payloads",
        [make_response(1, "0700", body), make_response(2, "700", body)],
    )
    (stored,) = (
        ingest.ingest(warehouse, NEWS, responses, ["0700"], days_back=1)
        .read()
        .collect()
    )
    assert (stored.record_index, stored.headline, json.loads(stored.raw_payload)) == (
        1,
        recent["headline"],
        recent,
    )


def test_reads_responses_from_text_files_partitioned_by_symbol(spark, tmp_path):
    record = {
        "datetime": 1704204000,
        "headline": "Plant opens",
        "period": "2024-01-04",
        "actual": 1.5,
    }
    for symbol in ("0700", "0800"):
        (tmp_path / f"symbol={symbol}").mkdir()
        (tmp_path / f"symbol={symbol}" / "response.json").write_text(
            json.dumps([record], indent=2)
        )
    news = providers.scan_news(
        spark, tmp_path, ["0700"], today=make_date("02-01"), file_format="text"
    )
    assert_rows(
        news.select("symbol", "published_at"), [("0700", make_datetime("01-02", 14))]
    )
    earnings = providers.scan_earnings(spark, tmp_path, file_format="text")
    assert_rows(
        earnings.select("symbol", "actual_eps", "consensus_eps"),
        [("0700", 1.5, None), ("0800", 1.5, None)],
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_provider_bars_match_across_file_formats(
    spark, messy_dir, tmp_path, file_format
):
    read_input(spark, messy_dir, "provider_bars").write.save(
        str(tmp_path / "bars"),
        file_format,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    exported = providers.read_provider_bars(spark, tmp_path / "bars", file_format)
    original = providers.read_provider_bars(
        spark, input_path(messy_dir, "provider_bars")
    )
    # CSV does not distinguish an empty symbol from null.
    assert_rows(exported.fillna("", "symbol"), original)


def test_bars_round_trip_through_pack_and_unpack(spark, warehouse, messy_dir):
    path = input_path(messy_dir, "provider_bars")
    packed = ingest.pack_prices(warehouse, path).read()
    assert list(json.loads(packed.first().payload)) == [*"stohlcv", "_provider"]
    original = providers.read_provider_bars(spark, path).dropna(subset="ts")
    value_columns = [F.col(name).cast("double") for name in BAR_VALUE_COLUMNS]
    assert_rows(
        PRICES.unpack(packed).select("symbol", "ts", *value_columns),
        original.select("symbol", "ts", *value_columns),
    )


def test_price_extract_is_idempotent(spark, warehouse, messy_dir):
    for _ in range(2):
        raw = ingest.extract_prices(
            warehouse, input_path(messy_dir, "provider_bars"), None, "max", RUN_TIME
        )
    stored = raw.read().collect()
    quarantined = warehouse.quarantine("provider_bars").read()
    assert (
        len(stored) + quarantined.count()
        == read_input(spark, messy_dir, "provider_bars").count()
    )
    for row in stored:
        body = json.loads(row.raw_payload)
        assert (row.ts, row.volume) in zip(body["t"], body["v"])


def test_extracts_with_same_run_time_load_all_bars_with_full_payloads(
    spark, warehouse, tmp_path
):
    bar_times = [
        f"{RUN_TIME.date() - dt.timedelta(days=days_back)} 00:00:00+00:00"
        for days_back in range(300)
    ]
    bars = [
        {"symbol": symbol, "bar_time": bar_time, "close": 1.0}
        for symbol in "AB"
        for bar_time in bar_times
    ]
    table(spark, "provider_bars", bars).write.parquet(str(tmp_path / "bars"))
    for symbols in (["A"], ["B"], table(spark, "watchlist", [{"symbol": "A"}])):
        raw = ingest.extract_prices(
            warehouse, str(tmp_path / "bars"), symbols, "2y", RUN_TIME
        )
    responses = raw.read().groupBy("symbol", "raw_payload").count().collect()
    assert sorted(
        (symbol, len(json.loads(body)["t"]), n) for symbol, body, n in responses
    ) == [
        ("A", 300, 300),
        ("B", 300, 300),
    ]


def test_response_file_load_is_idempotent_and_quarantines_invalid_files(
    spark, warehouse, tmp_path
):
    bodies = {
        "0700": price_body(),
        "B/WS +50%": price_body(),
        "_é": "",
        ".x": "<html>",
        "unwatched": price_body(),
    }
    for symbol, body in bodies.items():
        partition_dir = tmp_path / "prices" / f"symbol={quote(symbol, safe='')}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "response.json").write_text(body)
    for _ in range(2):
        ingest.load_response_files(
            warehouse, str(tmp_path), list(bodies)[:-1], RUN_TIME
        )
    loaded = (
        warehouse.scan(RAW, "raw_prices")
        .groupBy("symbol", "raw_payload", "load_ts")
        .count()
    )
    assert_rows(
        loaded,
        [(symbol, price_body(), RUN_TIME, 3) for symbol in ("0700", "B/WS +50%")],
    )
    quarantined = (
        warehouse.quarantine("price_payloads").read().select("symbol", "reason")
    )
    assert_rows(quarantined, [("_é", "missing"), (".x", "malformed")])
    assert warehouse.scan(RAW, "raw_news").isEmpty()


def test_audit_quarantines_rejected_bodies_unchanged(spark, warehouse):
    ingest.audit_landed(
        warehouse,
        {
            PRICES: make_price_payloads(spark, price_body(), "null"),
            NEWS: make_price_payloads(spark, "null", "<p>\n"),
        },
    )
    quarantined = (
        warehouse.quarantine("audited_payloads")
        .read()
        .select("feed", "payload", "reason")
    )
    assert_rows(
        quarantined, [("prices", "null", "wrong_shape"), ("news", "<p>\n", "malformed")]
    )


@pytest.mark.parametrize(
    "stopped_at", ["claimed_news_payloads", "raw_news", "quarantined_news_payloads"]
)
def test_resumed_load_matches_uninterrupted_load(
    spark, warehouse, messy_dir, stopped_at
):
    responses = read_input(spark, messy_dir, "news_payloads")
    # The remaining responses are late-arriving data for nightly batches that are already loaded.
    resume_load(warehouse, {NEWS: responses.where("payload_id < 300")})
    with stop_before_commit(stopped_at):
        resume_load(warehouse, {NEWS: responses})
    assert resume_load(warehouse, {NEWS: responses}) > 0

    expected = ingest.rows_to_load(NEWS, responses)
    assert_rows(warehouse.scan(RAW, "raw_news").select(expected.columns), expected)
    assert_rows(warehouse.quarantine("news_payloads").read(), NEWS.rejected(responses))
    files = list_warehouse_files(warehouse)
    assert resume_load(warehouse, {NEWS: responses}) == 0
    assert list_warehouse_files(warehouse) == files


def test_load_skips_responses_loaded_by_another_job(spark, warehouse):
    ingest.ingest(warehouse, PRICES, make_price_payloads(spark, price_body()))
    resume_load(
        warehouse, {PRICES: make_price_payloads(spark, price_body(), price_body())}
    )
    assert_rows(
        warehouse.scan(RAW, "raw_prices").groupBy("payload_id").count(),
        [(0, 3), (1, 3)],
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_upserts_are_order_independent_idempotent_and_atomic(
    spark, warehouse, messy_dir, feed
):
    history, responses = (
        read_input(spark, messy_dir, name)
        for name in (feed.raw_table, feed.landing_table)
    )
    target = UpsertTable(warehouse, feed)
    target.merge_responses(responses, "landed")
    rows_before = target.read().collect()
    with stop_before_commit(f"current_{feed.name}"):
        target.merge_rows(history, "history")
    assert_rows(target.read(), rows_before)

    target.merge_rows(history, "history")
    target.merge_responses(responses, "landed")
    expected_sql = {
        PRICES: loading_sql.MERGED_BARS,
        NEWS: loading_sql.MERGED_ARTICLES,
        EARNINGS: loading_sql.MERGED_EARNINGS,
    }
    assert_matches_sql(target.read().drop("raw_payload"), expected_sql[feed], messy_dir)
    source_df = history.unionByName(feed.raw_rows(responses))
    null_key_df = source_df.exceptAll(source_df.dropna(subset=history.columns[:2]))
    assert_rows(
        warehouse.quarantine(f"current_{feed.name}").read().select(null_key_df.columns),
        null_key_df,
    )


def test_article_upsert_keeps_latest_payload(spark, warehouse):
    target = UpsertTable(warehouse, NEWS)
    for date, payload in (("01-05", '{"v": 0}'), ("01-03", '{"v": 1}')):
        target.merge_rows(
            table(
                spark,
                "raw_news",
                [
                    article(
                        "A",
                        make_datetime("01-02"),
                        raw_payload=payload,
                        load_ts=make_datetime(date),
                    )
                ],
            )
        )
    assert_rows(
        target.read(),
        [
            (
                "A",
                make_datetime("01-02"),
                "headline",
                make_datetime("01-03"),
                make_datetime("01-05"),
                '{"v": 0}',
            )
        ],
    )


def test_full_refresh_removes_old_rows_and_resets_logs_only_on_request(
    spark, warehouse, messy_dir
):
    nightly.import_history(warehouse, messy_dir, [*RAW_TABLE_NAMES, *publish.LOG_NAMES])
    publish.publish_layers(warehouse)
    publish.publish_article_fact(warehouse, warehouse.scan(RAW, "raw_news"))
    IncrementalFeatures(warehouse).catch_up()
    UpsertTable(warehouse, EARNINGS).merge_rows(warehouse.scan(RAW, "raw_earnings"))
    warehouse.table(MART, "price_revisions").replace(warehouse.scan(RAW, "raw_prices"))
    metrics_count = read_input(spark, messy_dir, "ml_model_metrics").count()

    date_without_responses = make_date("01-01")
    nightly.full_refresh(warehouse, messy_dir, date_without_responses)
    other_tables = ["fct_news", "current_earnings", "price_revisions"]
    counts = publish.relation_counts(
        warehouse, [*RAW_TABLE_NAMES, *publish.TRANSFORMED_RELATIONS, *other_tables]
    )
    assert [row.n_rows for row in counts.collect()] == [0] * 16
    mart = IncrementalFeatures(warehouse)
    assert (
        mart.read().isEmpty()
        and mart.last_load is None
        and warehouse.scan(RAW, "feature_articles").isEmpty()
    )
    assert publish.scan(warehouse, "ml_model_metrics").count() == metrics_count

    nightly.full_refresh(warehouse, messy_dir, date_without_responses, reset_logs=True)
    assert [publish.scan(warehouse, name).count() for name in publish.LOG_NAMES] == [
        0,
        0,
    ]
