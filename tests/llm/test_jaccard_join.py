"""Tests for the token-group Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from closecall.llm import frames, jaccard_join, queries, shingles
from closecall.llm.corpus import WORD_PATTERN
from closecall.llm.jaccard_join import drop_near_duplicates, jaccard_components
from closecall.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_query_plan, settings


def brute_force_jaccard_join(texts, width=5, percent=75):
    def build_shingle_set(text):
        words = re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        } - {()}

    shingle_sets = [build_shingle_set(text) for text in texts]
    component_ids, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return list(
        zip(
            range(len(shingle_sets)), map(len, shingle_sets), component_ids, link_counts
        )
    )


def make_near_duplicate_corpus():
    """Build a corpus with borderline near duplicates, a transitive chain, many exact duplicates and a common passage."""
    rng, passage, texts = random.Random(0), generate_words("passage", 40), []
    for _ in range(160):
        words = generate_words("popular", 90)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(90)] = rng.choice(["one", "two"])
        texts.append(words + passage[: rng.choice([0, 0, 20, 40])])
    texts += [
        generate_words("chain", 400)[start : start + 100] for start in range(0, 300, 10)
    ]
    texts += [generate_words(n, rng.randint(0, 25)) + passage for n in range(80)]
    texts += [generate_words("copied", 30)] * 120
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_finds_all_links_with_small_groups_hot_shingles_and_shuffle_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "HOT_FROM", 100)
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    texts = make_near_duplicate_corpus()
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            frames.BATCH_BYTES_CONFIG_KEY: "10000",
        },
    ):
        assert_rows(
            jaccard_components(make_documents(spark, texts), group_tokens=2_000),
            brute_force_jaccard_join(texts),
        )


@pytest.mark.parametrize("count_links", [False, True])
def test_connects_large_cluster_without_comparing_all_group_pairs(
    spark, monkeypatch, count_links
):
    original_visit = jaccard_join._visit
    pair_counts = []

    def visit_spy(matrix, pairs, *args):
        pair_counts.append(pairs.select("visitor", "group").distinct().count())
        return original_visit(matrix, pairs, *args)

    monkeypatch.setattr(jaccard_join, "_visit", visit_spy)
    monkeypatch.setattr(jaccard_join, "STAR_FROM", 4)
    texts = make_near_duplicate_corpus()
    cluster_texts = [
        " ".join([*generate_words("crowd", 40), str(n)]) for n in range(1600)
    ]
    actual = jaccard_components(
        make_documents(spark, texts + cluster_texts),
        group_tokens=2_000,
        count_links=count_links,
    )
    expected_cluster_rows = [
        (len(texts) + n, 37, len(texts), len(cluster_texts) - 1)
        for n in range(len(cluster_texts))
    ]
    assert_rows(
        actual,
        [
            row[: 3 + count_links]
            for row in brute_force_jaccard_join(texts) + expected_cluster_rows
        ],
    )
    # The large cluster alone fills 200 groups, so an exhaustive comparison would cover about 20,000 pairs.
    assert len(pair_counts) == 2 and sum(pair_counts) < 1_000


def test_supports_custom_shingle_width_and_threshold(spark):
    texts = make_near_duplicate_corpus()
    assert_rows(
        jaccard_components(make_documents(spark, texts), 2, 30),
        brute_force_jaccard_join(texts, 2, 30),
    )


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text_words = generate_words("long", 40_000)
    boundary_texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
    ]
    cases = [
        "Short  TEXT",
        "short\ttext\n",
        "short text too",
        "É",
        "é",
        " ".join(long_text_words),
        " ".join(long_text_words[9_000:]),
    ]
    texts = [*EDGE_CASE_TEXTS, None, "", *boundary_texts, *cases]
    docs = with_conflicting_columns(
        make_documents(spark, texts),
        "n_shingles",
        "component_id",
        "text_hash",
        "tokens",
    )
    assert_rows(jaccard_components(docs), brute_force_jaccard_join(texts))


def test_keeps_one_row_per_duplicate_group(spark):
    text_a = " ".join(generate_words(1, 60))
    text_b = " ".join(generate_words(2, 60))
    rows = [
        (9, text_a),
        (3, f"{text_a} more"),
        (5, text_b),
        (5, text_b),
        (6, text_b),
        (None, text_a),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
        ),
        "count",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id", "text"), [rows[1], rows[2], *rows[5:]])


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_components(make_documents(spark, []), min_percent=0)


def test_near_duplicates_query_matches_reference_sql(spark, data_dir):
    assert_rows(
        queries.near_duplicates(spark, data_dir),
        run_corpus_sql(NEAR_DUPLICATE_COMPONENTS, data_dir),
    )


def test_regroups_only_sets_near_large_cluster(spark, monkeypatch):
    original_build_matrix = jaccard_join._token_group_matrix
    set_counts = []

    def build_matrix_spy(token_sets, *args):
        set_counts.append(token_sets.count())
        return original_build_matrix(token_sets, *args)

    monkeypatch.setattr(jaccard_join, "_token_group_matrix", build_matrix_spy)
    monkeypatch.setattr(jaccard_join, "STAR_FROM", 4)
    cluster_texts = [
        " ".join([*generate_words("crowd", 40), str(n)]) for n in range(100)
    ]
    paired_texts = [" ".join([*generate_words(n // 2, 40), str(n)]) for n in range(200)]
    assert_rows(
        jaccard_components(
            make_documents(spark, cluster_texts + paired_texts), group_tokens=2_000
        ),
        brute_force_jaccard_join(cluster_texts + paired_texts),
    )
    assert set_counts == [300, 100]


def test_shared_tokens_plan_has_no_join(spark):
    texts = make_documents(
        spark, ["a b c", "b c d", "x y z"], ids=[-7, 2, 3]
    ).selectExpr("*", "0L AS text_hash")
    copy_counts = texts.selectExpr("doc_id", "doc_id * 10 AS copies")
    token_sets = shingles.shared_tokens(
        texts, shingles.profile_texts(texts, 1), 1, copy_counts
    )
    assert "Join" not in get_query_plan(token_sets)
    assert_rows(
        token_sets.selectExpr("doc_id", "copies", "size(tokens)"),
        [(-7, -70, 2), (2, 20, 2)],
    )
