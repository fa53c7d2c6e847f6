"""Hash word shingles and find those that occur in more than one document.

Most shingles occur in only one document and so contribute to no intersection. Filtering them out
requires the only shuffle of all shingles, so both it and the shuffle back to documents use compressed
arrays rather than rows. Shared shingles are returned as tokens: a 56-bit hash prefixed with a byte that
increases with document frequency, so that sorting tokens puts the rare ones first.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.llm.frames import limit_arrow_batch_size, materialize
from closecall.llm.pieces import hash_pieces, mix64
from closecall.operators.selection import union_by_name
from closecall.operators.skew import task_count

HASH_BITS = 56
SHINGLES_PER_BUCKET = 2_000_000
# Batches are buffered up to this many shingles per pack; otherwise packs would shrink as the bucket count grows.
SHINGLES_PER_PACK = 10_000
PACK_COLUMNS = "bucket int, shingles binary, owners binary"

# Each batch reports shingles found in at least REPORTED_FROM of its texts. The most frequent are hot keys: they
# are known to be shared, and are salted across all buckets. This affects skew only, never the resulting edges.
REPORTED_FROM, HOT_FROM, MAX_HOT = 3, 500, 200_000


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Fewer than ``width`` words form a single shingle."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    word_hashes = hash_pieces(encoded.dictionary.cast(pa.large_binary()))[
        encoded.indices.to_numpy()
    ]
    shingle_hashes = word_hashes.copy()
    for offset in range(1, width):
        shingle_hashes[:-offset] = (
            shingle_hashes[:-offset] * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset:]
        )
    shingle_hashes = mix64(shingle_hashes) >> (64 - HASH_BITS)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            single_shingle = [
                xxhash.xxh3_64_intdigest(word_hashes[start:end]) >> (64 - HASH_BITS)
            ]
            return np.array(single_shingle if end > start else [], np.uint64)
        sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
        return sorted_hashes[_find_run_starts(sorted_hashes)]

    return [
        get_distinct_shingles(start, end)
        for start, end in pairwise(words.offsets.to_pylist())
    ]


def _profile_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch["text"], width)
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        shingles, counts = np.unique(
            np.concatenate(list(dict(zip(fingerprints, sets)).values())),
            return_counts=True,
        )
        is_common = counts >= REPORTED_FROM
        common = pa.StructArray.from_arrays(
            [shingles[is_common].view(np.int64), counts[is_common]],
            ["shingle", "texts"],
        )
        list_offsets = np.append(0, np.full(len(batch), len(common))).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "fingerprint": fingerprints,
                "n_shingles": [len(shingles) for shingles in sets],
                "common": pa.ListArray.from_arrays(list_offsets, common),
            }
        )


def profile_texts(texts: DataFrame, width: int) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``text_hash`` with its shingle set's ``fingerprint`` and ``n_shingles``.

    The first row of each batch also lists that batch's frequent shingles in ``common``.
    """
    limit_arrow_batch_size(texts.sparkSession)
    schema = "doc_id bigint, text_hash bigint, fingerprint binary, n_shingles bigint"
    common_field = "common array<struct<shingle bigint, texts bigint>>"
    return materialize(
        texts.mapInArrow(
            partial(_profile_batches, width=width), f"{schema}, {common_field}"
        ),
        "shingle-profiles",
    )


def _to_frequency_tokens(shingles: np.ndarray, documents: np.ndarray) -> np.ndarray:
    log_frequency = np.minimum(4 * np.log2(documents), 127).astype(np.uint64)
    return shingles | (log_frequency << HASH_BITS)


def _find_hot_shingles(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``MAX_HOT`` of the most frequent shingles, and their tokens."""
    counts = (
        profiles.select(F.inline("common"))
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
    )
    hot = (
        counts.where(F.col("texts") >= HOT_FROM)
        .orderBy(F.desc("texts"), "shingle")
        .limit(MAX_HOT)
        .toArrow()
    )
    shingles = hot["shingle"].to_numpy().astype(np.uint64)
    return shingles, _to_frequency_tokens(shingles, hot["texts"].to_numpy())


def _compress_values(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress 64-bit values, first splitting them into byte planes so that low-entropy bytes compress well."""
    return compressor.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def _decompress_values(packs: pa.ChunkedArray) -> np.ndarray:
    planes = [
        np.frombuffer(zstandard.decompress(pack), np.uint8).reshape(8, -1)
        for pack in packs.to_pylist()
    ]
    return np.ascontiguousarray(np.hstack(planes).T).view(np.uint64).ravel()


def _pack_postings(
    buckets: np.ndarray, shingles: np.ndarray, doc_ids: np.ndarray
) -> pa.Table:
    """Pack postings into one row per bucket, holding its compressed shingles and their document ids."""
    order = np.argsort(buckets, kind="stable")
    compressor = zstandard.ZstdCompressor(level=1)
    starts = np.flatnonzero(_find_run_starts(buckets[order]))
    packs = {
        name: pa.array(
            [
                _compress_values(part, compressor)
                for part in np.split(values[order], starts)[1:]
            ],
            pa.binary(),
        )
        for name, values in (("shingles", shingles), ("owners", doc_ids))
    }
    return pa.table({"bucket": buckets[order[starts]].astype(np.int32), **packs})


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield packed postings for all shingles, bucketed by shingle hash, or by document id for hot shingles."""
    hot_shingles, hot_tokens = hot.value
    buffer, flush_threshold = [], min(
        n_buckets * SHINGLES_PER_PACK, SHINGLES_PER_BUCKET
    )
    for batch in batches:
        unique_ids, row_indices = np.unique(
            batch["doc_id"].to_numpy(), return_index=True
        )
        sets = shingle_sets(batch["text"].take(row_indices), width)
        shingles = np.concatenate(sets)
        doc_ids = unique_ids.view(np.uint64).repeat([len(hashes) for hashes in sets])
        hot_indices = (
            pc.index_in(shingles, pa.array(hot_shingles)).fill_null(-1).to_numpy()
        )
        salted = np.flatnonzero(hot_indices >= 0)
        buckets = _hash_to_bucket(shingles, n_buckets)
        buckets[salted], shingles[salted] = (
            _hash_to_bucket(mix64(doc_ids[salted]), n_buckets),
            hot_tokens[hot_indices[salted]],
        )
        buffer.append((buckets, shingles, doc_ids))
        if sum(len(batch_buckets) for batch_buckets, _, _ in buffer) >= flush_threshold:
            yield from _pack_postings(*map(np.concatenate, zip(*buffer))).to_batches()
            buffer = []
    if buffer:
        yield from _pack_postings(*map(np.concatenate, zip(*buffer))).to_batches()


def _select_shared_postings(postings: pa.Table, n_buckets: int) -> pa.Table:
    """Filter postings to shared shingles, convert them to tokens and rebucket them by document id."""
    shingles = _decompress_values(postings["shingles"])
    order = np.argsort(shingles)
    shingles = shingles[order]
    is_start = _find_run_starts(shingles)
    is_shared = ~is_start | ~np.roll(is_start, -1) | (shingles >> HASH_BITS > 0)
    shingles = shingles[is_shared]
    doc_ids = _decompress_values(postings["owners"])[order[is_shared]]
    run_ids = np.cumsum(is_start[is_shared]) - 1
    tokens = np.where(
        shingles >> HASH_BITS > 0,
        shingles,
        _to_frequency_tokens(shingles, np.bincount(run_ids)[run_ids]),
    )
    return _pack_postings(_hash_to_bucket(mix64(doc_ids), n_buckets), tokens, doc_ids)


def _with_buckets(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = _hash_to_bucket(
            mix64(batch["doc_id"].to_numpy().astype(np.uint64)), n_buckets
        )
        yield batch.append_column("bucket", pa.array(buckets, pa.int32()))


def _build_token_sets(rows: pa.Table) -> pa.Table:
    """Inner-join the documents in ``rows`` to the postings in ``rows``, collected as a sorted set of ``tokens``."""
    documents = rows.filter(rows["owners"].is_null()).drop_columns(
        ["bucket", "shingles", "owners"]
    )
    postings = rows.filter(rows["owners"].is_valid())
    if not len(postings):
        return documents.slice(0, 0).append_column(
            "tokens", pa.array([], pa.list_(pa.int64()))
        )
    tokens, doc_ids = (
        _decompress_values(postings[name]).view(np.int64)
        for name in ("shingles", "owners")
    )
    order = np.lexsort((tokens, doc_ids))
    order = order[_find_run_starts(doc_ids[order]) | _find_run_starts(tokens[order])]
    starts = np.flatnonzero(_find_run_starts(doc_ids[order]))
    sets = pa.ListArray.from_arrays(
        np.append(starts, len(order)).astype(np.int32), tokens[order]
    )
    indices = pc.index_in(documents["doc_id"], pa.array(doc_ids[order[starts]]))
    return documents.filter(indices.is_valid()).append_column(
        "tokens", sets.take(indices.drop_null().combine_chunks())
    )


def shared_tokens(
    texts: DataFrame, profiles: DataFrame, width: int, documents: DataFrame
) -> DataFrame:
    """Add ``tokens`` to ``documents``: the shingles each one shares with other texts, rarest first.

    ``profiles`` comes from ``profile_texts`` and must cover ``texts``. Documents with no shared shingles are dropped.
    ``documents`` has one narrow row per ``doc_id``. It is co-partitioned with the tokens, which a join would reshuffle.
    """
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(task_count(texts), total_shingles // SHINGLES_PER_BUCKET)
    hot = texts.sparkSession.sparkContext.broadcast(_find_hot_shingles(profiles))

    def apply_per_bucket(
        df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            df.repartitionById(n_buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(func, schema)
        )

    emit_postings = partial(_emit_postings, width=width, n_buckets=n_buckets, hot=hot)
    postings = texts.select("doc_id", "text").mapInArrow(emit_postings, PACK_COLUMNS)
    shared = apply_per_bucket(
        postings,
        lambda bucket: _select_shared_postings(bucket, n_buckets),
        PACK_COLUMNS,
    )
    schema = documents.schema.toNullable().toDDL()
    bucketed_docs = documents.mapInArrow(
        partial(_with_buckets, n_buckets=n_buckets), f"{schema}, bucket int"
    )
    return apply_per_bucket(
        union_by_name([shared, bucketed_docs]),
        _build_token_sets,
        f"{schema}, tokens array<bigint>",
    )
