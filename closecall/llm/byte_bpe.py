"""Byte-level BPE encoding and decoding using a token ranks file.

A regex splits each text into pre-tokens, which are encoded in two tiers. Pre-tokens that are already
in the vocabulary are resolved by a minimal perfect hash with one probe and one comparison. The rest
fall back to heap-based BPE merging of their bytes.
"""

from base64 import b64decode
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from closecall.llm.corpus import sanitize_text
from closecall.llm.frames import Kernel, apply_kernel, cache_kernel_per_worker
from closecall.llm.merging import merge_pairs
from closecall.llm.perfect_hash import build_displacements, lookup_slots
from closecall.llm.pieces import (
    TOKEN_IDS_TYPE,
    split_at_word_boundaries,
    hash_pieces,
    to_object_array,
    lengths_to_offsets,
    remembering,
    encode_row_pieces,
)

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file where each line holds a base64-encoded token and its rank, which is also its ID."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some bytes have no token"
        )
    return ranks


def _build_lookup_tables(ranks: dict[bytes, int]) -> dict:
    """Build the vocabulary arguments for ``_build_encoder``, with tokens and IDs ordered by hash slot."""
    tokens = pa.array(list(ranks), pa.large_binary())
    token_hashes = hash_pieces(tokens)
    displacements = build_displacements(token_hashes)
    slot_order = np.argsort(lookup_slots(token_hashes, displacements))
    ids = pa.array([[rank] for rank in ranks.values()], TOKEN_IDS_TYPE)
    return {
        "ranks": ranks,
        "displacements": displacements,
        "tokens": tokens.take(slot_order),
        "ids": ids.take(slot_order),
    }


def _build_encoder(
    pattern: str,
    ranks: dict,
    displacements: np.ndarray,
    tokens: pa.Array,
    ids: pa.Array,
) -> Kernel:
    split = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str

    def bpe_encode(pretoken: bytes) -> list[int]:
        _, next_offsets = merge_pairs(pretoken, ranks.get)
        token_ids, start = [], 0
        while start < len(pretoken):
            token_ids.append(ranks[pretoken[start : next_offsets[start]]])
            start = next_offsets[start]
        return token_ids

    def encode_pretokens(pretokens: pa.Array) -> pa.ListArray:
        slots = lookup_slots(hash_pieces(pretokens), displacements)
        miss_indices = np.flatnonzero(
            pc.not_equal(tokens.take(slots), pretokens).to_numpy(zero_copy_only=False)
        )
        slots[miss_indices] = len(ids) + np.arange(len(miss_indices))
        merged_ids = pa.array(
            map(bpe_encode, to_object_array(pretokens.take(miss_indices))),
            TOKEN_IDS_TYPE,
        )
        return pa.concat_arrays([ids, merged_ids]).take(slots)

    def pretokenize(texts: pa.Array) -> pa.ListArray:
        matches = (
            [match for match, _ in split(text)]
            for text in to_object_array(texts.cast(pa.large_string()))
        )
        return pa.array(matches, pa.list_(pa.large_binary()))

    if pattern != SPLIT_PATTERN:
        cached_encode = remembering(encode_pretokens)
        return lambda texts: encode_row_pieces(pretokenize(texts), cached_encode)
    # The default pattern never matches across a word boundary, so it only needs to run on distinct words.
    cached_encode = remembering(
        lambda words: encode_row_pieces(pretokenize(words), encode_pretokens)
    )
    return lambda texts: encode_row_pieces(
        split_at_word_boundaries(texts), cached_encode
    )


def _build_decoder(ranks: dict[bytes, int]) -> Kernel:
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    tokens = pa.array(
        [id_to_token.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode(batch: pa.ListArray) -> pa.Array:
        ids = batch.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            batch.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        token_bytes = tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=batch.is_null()), b""
        )

    return decode


def load_encoder(
    spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> Kernel:
    """Return the Arrow batch kernel used by ``encode_texts``, for tasks that process the token IDs further."""
    return cache_kernel_per_worker(
        spark,
        _build_encoder,
        pattern=pattern,
        **_build_lookup_tables(read_ranks(ranks_path)),
    )


def load_decoder(spark: SparkSession, ranks_path: str) -> Kernel:
    """Return the Arrow batch kernel used by ``decode_ids``."""
    return cache_kernel_per_worker(spark, _build_decoder, ranks=read_ranks(ranks_path))


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode each full text into a ``token_ids`` column, pre-tokenizing with ``pattern`` (Oniguruma syntax).

    There are no special tokens. Null or empty text produces an empty array. Rows are encoded
    independently without a shuffle, so duplicates are preserved and other columns don't affect the
    result. An existing ``token_ids`` column is replaced.
    """
    spark = docs.sparkSession
    ids = apply_kernel(
        spark,
        load_encoder(spark, ranks_path, pattern),
        sanitize_text(text_col),
        TOKEN_IDS_TYPE,
    )
    return docs.withColumn("token_ids", ids)


def decode_ids(
    df: DataFrame, ranks_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column, replacing any existing column of that name.

    The output is binary because a token sequence may end in the middle of a character. The result is
    null if the array is null or contains a null or out-of-vocabulary ID.
    """
    spark = df.sparkSession
    return df.withColumn(
        "decoded",
        apply_kernel(
            spark, load_decoder(spark, ranks_path), F.col(token_ids_col), pa.binary()
        ),
    )
