"""Tests for block-max search against a brute-force reference that scores every pair."""

import math

import numpy as np
import pytest

from closecall.llm import queries
from closecall.llm.block_search import (
    GREATEST,
    LEAST,
    build_block_index,
    quantize,
    search_shard,
    top_k,
)
from closecall.llm.corpus import TABLE_SCHEMAS
from closecall.llm.queries_sql import HIGHEST_INNER_PRODUCTS
from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_rows


def make_vectors(spark, rows):
    return quantize(
        with_conflicting_columns(
            spark.createDataFrame(rows, TABLE_SCHEMAS["embeddings"]),
            "terms",
            "score",
            "shard",
        )
    )


def brute_force_top_k(rows, query_ids, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }

    def score(left_id, right_id):
        return max(
            LEAST,
            min(
                GREATEST,
                sum(a * b for a, b in zip(quantized[left_id], quantized[right_id])),
            ),
        )

    for query_id in query_ids:
        top_matches = sorted(
            (-score(query_id, vec_id), vec_id)
            for vec_id in quantized
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_matches, 1)
        )


def test_top_k_handles_ties_and_duplicate_vectors_across_shards_and_batches(spark):
    rng = np.random.default_rng(0)
    rows = [
        (n, [1.0, -1.0, 0.5] if n % 3 == 0 else (rng.integers(-2, 3, 3) / 2).tolist())
        for n in range(-300, 600)
    ]
    vectors = make_vectors(spark, rows)
    index = build_block_index(vectors, block_size=4)
    actual = top_k(
        vectors.where("vec_id % 20 = 0"), index, k=7, batch_queries=16, shard_blocks=64
    )
    assert_rows(actual, brute_force_top_k(rows, range(-300, 600, 20), 7))


def test_prunes_most_blocks_when_adjacent_ids_have_similar_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(50, 16)).repeat(40, axis=0) + rng.normal(
        0, 0.05, (2000, 16)
    )
    rows = list(enumerate(points.tolist()))
    query_vectors = make_vectors(spark, rows[::100]).toArrow()
    index = build_block_index(make_vectors(spark, rows), 8).toArrow()
    actual, n_scored = search_shard(query_vectors, index, 10, exclude_self=True)
    assert n_scored < 0.1 * len(query_vectors) * len(index)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            rows, range(0, 2000, 100), 10
        )
    ]
    assert_rows(zip(*actual.to_pydict().values()), expected)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.25]),
        (1, []),
        (2, [-1e-9]),
        (3, [1.0, 2.0, 3.0]),
        (4, [1e6 + 0.5, 3e5]),
        (5, [-9e12, 1.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf, 0.0]),
        (None, [1.0]),
    ]
    vectors = make_vectors(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (3, [0.0])]
    )
    assert_rows(
        top_k(vectors, build_block_index(vectors, 2)),
        brute_force_top_k(valid_rows, range(6), 10),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert top_k(
        make_vectors(spark, rows), build_block_index(make_vectors(spark, rows))
    ).isEmpty()


def test_nearest_vectors_query_matches_reference_sql(spark, data_dir):
    actual = queries.nearest_vectors(spark, data_dir)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(actual, run_corpus_sql(HIGHEST_INNER_PRODUCTS, data_dir))
