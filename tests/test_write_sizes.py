"""Raw rows and articles contain repeated text, so they are distributed across write tasks by uncompressed size."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from closecall.plans import ingest, nightly, publish
from closecall.sources.inputs import input_path
from closecall.sources.tables import WRITE_BYTES_KEY
from closecall.sources.warehouse import MART, RAW
from tests.support import (
    article,
    assert_rows,
    make_datetime,
    make_bar,
    to_epoch_seconds,
    report,
    make_response,
    settings,
    table,
    write_data_dir,
)


def response_bytes_per_file(rows):
    sizes_df = rows.groupBy("_metadata.file_path").agg(
        F.sum(F.octet_length("raw_payload"))
    )
    return [size for _, size in sizes_df.collect()]


def most_text_in_a_file(rows):
    text_col = F.concat_ws(
        "", *[name for name, dtype in rows.dtypes if dtype == "string"]
    )
    return max(
        size
        for _, size in rows.groupBy("_metadata.file_path")
        .agg(F.sum(F.octet_length(text_col)))
        .collect()
    )


def run_price_extraction(warehouse, folder, symbols, n_bars, bytes_per_task):
    timestamps = [
        make_datetime("01-02") + dt.timedelta(minutes=n) for n in range(n_bars)
    ]
    bars = [
        {"symbol": symbol, "bar_time": f"{ts}+00:00", "close": 1.5}
        for symbol in symbols
        for ts in timestamps
    ]
    path = input_path(write_data_dir(folder, provider_bars=bars), "provider_bars")
    with settings(warehouse.spark, {WRITE_BYTES_KEY: str(bytes_per_task)}):
        return ingest.extract_prices(
            warehouse, path, None, run_time=make_datetime("01-31")
        ).read()


def test_extraction_splits_month_across_tasks_and_keeps_each_response_in_one_file(
    warehouse, tmp_path
):
    prices_df = run_price_extraction(
        warehouse, tmp_path, map(str, range(400)), 20, 1_000_000
    )
    assert (
        prices_df.count() == 8_000
        and max(response_bytes_per_file(prices_df)) < 1_500_000
    )
    assert prices_df.select("symbol", "_metadata.file_path").distinct().count() == 400


def test_extraction_splits_large_response_across_tasks(warehouse, tmp_path):
    prices_df = run_price_extraction(warehouse, tmp_path, ["A"], 1_500, 10_000_000)
    bytes_per_file = response_bytes_per_file(prices_df)
    assert prices_df.count() == 1_500 and max(bytes_per_file) < sum(bytes_per_file) / 2


def test_refresh_splits_history_and_nightly_load_across_tasks(
    spark, warehouse, tmp_path
):
    dates = [*["01-02"] * 20, "02-02", None]
    symbols = list(map(str, range(400)))
    body = json.dumps(
        {"s": "ok", "t": [to_epoch_seconds(make_datetime("03-01"))] * 20}
        | dict.fromkeys("ohlcv", [1] * 20)
    )
    history = [
        make_bar(symbol, date, 1, raw_payload=body)
        for symbol in symbols
        for date in dates
    ] + [make_bar(None, None, 1)]
    nightly_payloads = [
        make_response(n, symbol, body, make_datetime("03-02"))
        for n, symbol in enumerate(symbols)
    ]
    data_dir = write_data_dir(
        tmp_path, raw_prices=history, price_payloads=nightly_payloads
    )
    with settings(spark, {WRITE_BYTES_KEY: "1000000"}):
        nightly.import_history(warehouse, data_dir, ["raw_prices"])
        imported_df = warehouse.table(RAW, "raw_prices").read()
        nightly.full_refresh(warehouse, data_dir, make_datetime("03-02").date())
    for df, expected_count in (
        (imported_df, len(history)),
        (warehouse.table(RAW, "raw_prices").read(), 8_000),
    ):
        assert (
            df.count() == expected_count
            and max(size or 0 for size in response_bytes_per_file(df)) < 1_500_000
        )


def test_refresh_splits_month_of_news_and_earnings_across_tasks(
    spark, warehouse, tmp_path
):
    # The article and its URL are synthetic.
    symbols = list(map(str, range(400)))
    headline = "Shares rise " * 10
    published = make_datetime("03-01")
    news_record = {
        "datetime": to_epoch_seconds(published),
        "headline": headline,
        "url": "https://news.example/" + "a" * 200,
    }
    earnings_record = {"period": "2024-02-29", "actual": 1.5, "note": "restated " * 40}
    data_dir = write_data_dir(
        tmp_path,
        watchlist=[{"symbol": symbol} for symbol in symbols],
        raw_news=[
            article(symbol, published, headline, raw_payload=json.dumps(news_record))
            for symbol in symbols
        ]
        * 4,
        raw_earnings=[
            report(symbol, "02-29", 1.5, raw_payload=json.dumps(earnings_record))
            for symbol in symbols
        ]
        * 4,
        news_payloads=[
            make_response(n, symbol, json.dumps([news_record] * 5), published)
            for n, symbol in enumerate(symbols)
        ],
        earnings_payloads=[
            make_response(n, symbol, json.dumps([earnings_record] * 5), published)
            for n, symbol in enumerate(symbols)
        ],
    )
    table_names = ["raw_news", "raw_earnings"]
    with settings(spark, {WRITE_BYTES_KEY: "200000"}):
        nightly.import_history(warehouse, data_dir, table_names)
        imported_dfs = [warehouse.table(RAW, name).read() for name in table_names]
        nightly.full_refresh(warehouse, data_dir, published.date())
    stored_dfs = [
        *imported_dfs,
        *[warehouse.table(RAW, name).read() for name in table_names],
        warehouse.table(MART, "fct_news").read(),
    ]
    assert [df.count() for df in stored_dfs] == [1_600, 1_600, 2_000, 2_000, 2_000]
    assert max(map(most_text_in_a_file, stored_dfs)) < 300_000


@pytest.mark.parametrize("published", [make_datetime("03-01"), None])
def test_articles_without_payload_or_symbol_are_distributed_by_headline(
    spark, warehouse, published
):
    headlines = [None, *[f"{n} " + "made up " * 50 for n in range(2_000)]]
    news_df = table(
        spark,
        "raw_news",
        [article(None, published, headline) for headline in headlines],
    )
    with settings(spark, {WRITE_BYTES_KEY: "200000"}):
        raw_df = warehouse.table(RAW, "raw_news").replace(news_df).read()
        fact_df = publish.publish_article_fact(warehouse, raw_df).read()
    assert_rows(raw_df, news_df)
    assert_rows(
        fact_df.select("published_at", "symbol", "headline"),
        news_df.select("published_at", "symbol", "headline"),
    )
    assert max(map(most_text_in_a_file, (raw_df, fact_df))) < 300_000


def test_large_write_caps_task_count_at_shuffle_bypass_threshold(spark, warehouse):
    news_df = table(
        spark,
        "raw_news",
        [article(str(n), make_datetime("03-01")) for n in range(5_000)],
    )
    with settings(spark, {WRITE_BYTES_KEY: "1000"}):
        stored_df = warehouse.table(RAW, "raw_news").replace(news_df).read()
    assert stored_df.count() == 5_000 and len(stored_df.inputFiles()) == 200
