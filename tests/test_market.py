"""Test peer groups against brute-force results and sketch estimates on skewed distributions."""

import json
import random

import pytest
from pyspark.sql import functions as F

from closecall.operators import peers, sketches
from closecall.operators.components import connected_components
from closecall.operators.metrics import classification_metrics
from closecall.operators.sentiment import daily_sentiment, scored_articles
from closecall.queries import market_sql
from closecall.sources.inputs import read_input
from tests.support import (
    article,
    assert_matches_sql,
    assert_rows,
    make_datetime,
    make_date,
    table,
    write_data_dir,
)


def make_articles_with_url(url, symbols):
    return [
        article(symbol, make_datetime("01-02"), raw_payload=json.dumps({"url": url}))
        for symbol in symbols
    ]


@pytest.mark.parametrize("max_narrow", [1, 4, 100])
def test_peer_groups_are_independent_of_max_narrow_threshold(
    spark, tmp_path, monkeypatch, max_narrow
):
    monkeypatch.setattr(peers, "_BLOCK_SIZE", 3)
    rng = random.Random(5)
    symbols = [f"S{i:02d}" for i in range(60)]
    clique = ["T1", "T2", "T3", "T4", "T5", "S00"]
    rows = make_articles_with_url("wrap", symbols) + [
        row for url in "xyz" for row in make_articles_with_url(url, clique)
    ]
    for i in range(70):
        start = rng.randrange(52)
        rows += make_articles_with_url(
            f"story-{i}",
            rng.sample(symbols[start : start + 9], rng.choice([2, 2, 2, 3, 6])),
        )
    input_dir = write_data_dir(tmp_path, raw_news=rows * 2)
    actual = peers.news_peer_groups(
        read_input(spark, input_dir, "raw_news"), max_narrow=max_narrow
    )
    assert_matches_sql(actual, market_sql.PEER_GROUPS, input_dir)


def test_articles_shared_by_all_symbols_are_not_expanded_into_pairs(spark):
    n_symbols = 60_000
    news = spark.range(3 * n_symbols).select(
        F.format_string("S%05d", F.col("id") % n_symbols).alias("symbol"),
        F.format_string('{"url": "wrap-%d"}', F.floor(F.col("id") / n_symbols)).alias(
            "raw_payload"
        ),
    )
    groups = (
        peers.news_peer_groups(news)
        .groupBy("n_peers", "group_symbol", "group_size")
        .count()
    )
    assert_rows(groups, [(n_symbols - 1, "S00000", n_symbols, n_symbols)])


def test_symbols_sharing_highest_fanout_articles_generate_no_candidate_pairs(
    spark, monkeypatch
):
    n_symbols, captured_pairs = 6_000, []
    original_fn = peers._candidate_cohort_pairs
    monkeypatch.setattr(
        peers,
        "_candidate_cohort_pairs",
        lambda *args: captured_pairs.append(original_fn(*args)) or captured_pairs[0],
    )
    story_urls = [
        F.format_string(f"story-{prime}-%d", F.col("id") % prime)
        for prime in (17, 19, 23)
    ]
    urls = F.explode(F.array(*map(F.lit, ("wrap-1", "wrap-2", "wrap-3")), *story_urls))
    news = spark.range(n_symbols).select(
        F.format_string("S%05d", "id").alias("symbol"), urls.alias("url")
    )
    groups = peers.news_peer_groups(
        news.withColumn("raw_payload", F.to_json(F.struct("url")))
    )
    assert_rows(
        groups.groupBy("n_peers", "group_size").count(),
        [(n_symbols - 1, n_symbols, n_symbols)],
    )
    assert captured_pairs[0].isEmpty()


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(1).sample(range(600), 600)
    chains = [nodes[:400], nodes[400:]]
    edges = spark.createDataFrame(
        [edge for chain in chains for edge in zip(chain, chain[1:])], "a int, b int"
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows(connected_components(edges), expected)


def test_rolling_auc_stays_within_error_bound_for_concentrated_scores(spark):
    outcome = (F.rand(1) < 0.1).cast("int")
    labeled_predictions = (
        spark.range(0, 200_000, 1, 8)
        .withColumn("outcome", outcome)
        .select(
            F.lit("v1").alias("model_version"),
            F.date_add(F.lit(make_date("01-01")), (F.col("id") % 5).cast("int")).alias(
                "date"
            ),
            (0.5 + 1e-9 * (F.randn(2) + F.col("outcome") + F.col("id") % 5)).alias(
                "p_up"
            ),
            "outcome",
        )
    )
    exact = classification_metrics(
        labeled_predictions, ["model_version"], "outcome"
    ).first()
    estimate = (
        sketches.rolling_auc(labeled_predictions)
        .where(F.col("date") == make_date("01-05"))
        .first()
    )
    assert estimate.n_predictions == 200_000 and exact.auc > 0.6
    assert estimate.auc == pytest.approx(exact.auc, abs=0.005)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    frequent_symbol = (
        F.when(bucket < 300, "BIG")
        .when(bucket < 310, "EDGE")
        .when(bucket < 314, "SMALL")
    )
    symbol = F.coalesce(frequent_symbol, F.col("id").cast("string"))
    news = spark.range(0, 300_000, 1, 8).select(
        symbol.alias("symbol"), F.lit(make_date("01-09")).alias("published_at")
    )
    article_counts = {
        row.symbol: row.articles for row in sketches.top_news_symbols(news).collect()
    }
    assert article_counts == pytest.approx({"BIG": 90_000, "EDGE": 3_000}, abs=300)


def test_daily_sentiment_deduplicates_articles_and_keeps_supplied_scores(spark):
    # The headlines are synthetic.
    rows = [article("A", make_datetime("01-02", 9), "Acme wins order")] * 3 + [
        article("A", make_datetime("01-02", 10), "Acme wins order", sentiment=-0.9),
        article("A", make_datetime("01-02", 11), None),
        article(None, make_datetime("01-02"), "Acme wins order"),
    ]
    articles = scored_articles(table(spark, "raw_news", rows))
    assert_rows(
        daily_sentiment(articles), [("A", make_date("01-02"), 3, 2, 1, 1, -0.2)]
    )
