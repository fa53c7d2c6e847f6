"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

The index sorts vectors by id and splits them into blocks. Each block stores a forward index of its rows
and the maximum weight of each term. Each component maps to two terms, one per sign, so the dot product of
a query's weights and those maxima is an upper bound on the block's scores, even with negative components.
Each query visits blocks in descending order of upper bound and stops when no bound can beat its k-th score.

Neither side is broadcast. Each task scores a bounded batch of queries against a bounded shard of blocks
and returns k rows per query. These partial results are then merged into a global top k.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.llm.frames import limit_arrow_batch_size, materialize
from closecall.llm.pieces import lengths_to_offsets

INDEX_COLUMNS = "ids array<bigint>, forward array<array<bigint>>, highest array<bigint>, lowest array<bigint>"
LEAST, GREATEST = -(2**63), 2**63 - 1

# Queries advance in lockstep, doubling the blocks visited per iteration up to this limit, so that
# one matrix multiplication scores a block against all the queries visiting it.
MAX_STRIDE = 32
# Approximate limit on the number of weights per batch or shard, regardless of vector length.
MAX_WEIGHTS = 4_000_000


def quantize(
    vectors: DataFrame,
    scale: int = 1024,
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
) -> DataFrame:
    """Quantize each valid vector as floor(scale * x), returning ``vec_id`` and integer ``terms``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically largest vector. Other columns are ignored.
    """
    components = F.col(embedding_col).cast("array<double>")
    is_valid = F.col(id_col).isNotNull() & F.forall(
        components, lambda x: F.abs(x) < math.inf
    )
    terms = F.transform(components, lambda x: F.floor(x * scale))
    return (
        vectors.where(is_valid)
        .groupBy(F.col(id_col).cast("long").alias("vec_id"))
        .agg(F.max(terms).alias("terms"))
    )


def _max_vector_length(*arrays: pa.ListArray) -> int:
    return max(pc.max(vectors.value_lengths()).as_py() for vectors in arrays)


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = np.append(np.arange(0, len(batch), block_size), len(batch)).astype(
            np.int32
        )
        weights = _to_matrix(batch["terms"], _max_vector_length(batch["terms"]))
        block_columns = [
            pa.ListArray.from_arrays(offsets, batch[name])
            for name in ("vec_id", "terms")
        ]
        extrema = [
            pa.array(list(ufunc.reduceat(weights, offsets[:-1])))
            for ufunc in (np.maximum, np.minimum)
        ]
        yield pa.record_batch(
            [*block_columns, *extrema], names=["ids", "forward", "highest", "lowest"]
        )


def build_block_index(vectors: DataFrame, block_size: int = 32) -> DataFrame:
    """Build and materialize an index over the output of ``quantize``, with one row per block."""
    limit_arrow_batch_size(vectors.sparkSession)
    sorted_vectors = (
        vectors.select("vec_id", "terms")
        .repartitionByRange("vec_id")
        .sortWithinPartitions("vec_id")
    )
    return materialize(
        sorted_vectors.mapInArrow(
            partial(_blocks, block_size=block_size), INDEX_COLUMNS
        ),
        "block-index",
    )


def _compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    return (
        products.clip(LEAST, GREATEST) if products.dtype == object else products
    ).astype(np.int64)


def search_shard(
    queries: pa.Table, blocks: pa.Table, k: int, exclude_self: bool
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` matches in ``blocks`` and the number of query-block pairs scored."""
    query_ids, terms = queries["vec_id"].to_numpy(), queries["terms"].combine_chunks()
    ids, forward, block_max, block_min = (
        blocks[name].combine_chunks()
        for name in ("ids", "forward", "highest", "lowest")
    )
    offsets, ids, forward = (
        lengths_to_offsets(ids.value_lengths().to_numpy()),
        ids.flatten().to_numpy(),
        forward.flatten(),
    )
    width = _max_vector_length(terms, forward)
    matrices = [
        _to_matrix(vectors, width) for vectors in (terms, forward, block_max, block_min)
    ]
    # Doubles multiply fastest and are exact below 2 ** 53; fall back to Python integers for larger scores.
    abs_score_bound = width * math.prod(
        np.abs(matrix.astype(float)).max(initial=1) for matrix in matrices[:2]
    )
    terms, forward, block_max, block_min = (
        matrix.astype(float if abs_score_bound < 2**52 else object)
        for matrix in matrices
    )

    bounds = _compute_inner_products(
        np.hstack([np.maximum(terms, 0), np.maximum(-terms, 0)]),
        np.hstack([block_max, -block_min]),
    )
    first_ids = ids[offsets[:-1]]
    visit_order = np.lexsort((np.broadcast_to(first_ids, bounds.shape), ~bounds))
    kth_score = np.full(len(terms), LEAST)
    kth_id = np.full(len(terms), GREATEST)

    def can_enter_top_k(
        query_idx: np.ndarray, scores: np.ndarray, row_ids: np.ndarray
    ) -> np.ndarray:
        return (scores > kth_score[query_idx]) | (
            (scores == kth_score[query_idx]) & (row_ids <= kth_id[query_idx])
        )

    top_hits = np.empty((3, 0), np.int64)
    all_queries = np.arange(len(terms))[:, None]
    n_visited = 0
    n_scored = 0
    while True:
        next_blocks = visit_order[
            :, n_visited : n_visited + min(n_visited + 1, MAX_STRIDE)
        ]
        active_queries, steps = np.nonzero(
            can_enter_top_k(
                all_queries, bounds[all_queries, next_blocks], first_ids[next_blocks]
            )
        )
        if not len(active_queries):
            return (
                pa.table(
                    {
                        "query_id": query_ids[top_hits[0]],
                        "vec_id": top_hits[1],
                        "score": top_hits[2],
                    }
                ),
                n_scored,
            )
        by_block = np.argsort(next_blocks[active_queries, steps])
        active_blocks, starts = np.unique(
            next_blocks[active_queries, steps][by_block], return_index=True
        )
        candidates = [top_hits]
        for block, block_queries in zip(
            active_blocks, np.split(active_queries[by_block], starts[1:])
        ):
            rows = slice(offsets[block], offsets[block + 1])
            scores = _compute_inner_products(terms[block_queries], forward[rows])
            query_idx, row_idx = np.nonzero(
                can_enter_top_k(block_queries[:, None], scores, ids[rows])
            )
            candidates.append(
                np.array(
                    [
                        block_queries[query_idx],
                        ids[rows][row_idx],
                        scores[query_idx, row_idx],
                    ]
                )
            )
        top_hits = np.hstack(candidates)
        if exclude_self:
            top_hits = top_hits[:, query_ids[top_hits[0]] != top_hits[1]]
        top_hits = top_hits[:, np.lexsort((top_hits[1], ~top_hits[2], top_hits[0]))]
        ranks = (
            np.arange(top_hits.shape[1]) - np.searchsorted(top_hits[0], top_hits[0]) + 1
        )
        queries_with_k_hits, last_ids, last_scores = top_hits[:, ranks == k]
        kth_id[queries_with_k_hits], kth_score[queries_with_k_hits] = (
            last_ids,
            last_scores,
        )
        top_hits = top_hits[:, ranks <= k]
        n_visited = n_visited + next_blocks.shape[1]
        n_scored = n_scored + len(active_queries)


def top_k(
    queries: DataFrame,
    index: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    batch_queries: int = 2_048,
    shard_blocks: int = 512,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` comes from ``quantize`` and ``index`` from ``build_block_index``. Ties are broken by
    ascending id. A query with fewer than ``k`` candidates returns them all, and the result is empty if
    either input is empty. Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    ``batch_queries`` and ``shard_blocks`` control the average task size and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(queries.select("vec_id", "terms"), "queries")

    def compute_bucket_count(
        df: DataFrame, rows_per_bucket: int, weights_per_row: Column
    ) -> int:
        n_rows, n_weights = df.agg(F.count("*"), F.sum(weights_per_row)).first()
        return max(n_rows // rows_per_bucket, (n_weights or 0) // MAX_WEIGHTS) + 1

    n_batches = compute_bucket_count(queries, batch_queries, F.size("terms"))
    n_shards = compute_bucket_count(
        index, shard_blocks, F.size("ids") * F.size("highest").cast("long")
    )

    def hash_to_bucket(n_buckets: int, key: Column) -> Column:
        return F.pmod(F.hash(key), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def search(batch: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(batch) or not len(shard):
            return pa.schema(
                dict.fromkeys(("query_id", "vec_id", "score"), pa.int64())
            ).empty_table()
        return search_shard(batch, shard, k, exclude_self)[0]

    batches = queries.select(
        "*",
        hash_to_bucket(n_batches, F.col("vec_id")).alias("batch"),
        explode_buckets(n_shards).alias("shard"),
    )
    shards = index.select(
        "*",
        explode_buckets(n_batches).alias("batch"),
        hash_to_bucket(n_shards, F.col("ids")[0]).alias("shard"),
    )
    cogrouped = batches.groupBy("batch", "shard").cogroup(
        shards.groupBy("batch", "shard")
    )
    candidates = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
