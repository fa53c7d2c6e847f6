"""Queries that run each corpus operator over its full table with production parameters.

Each query takes a Spark session and a data directory. Tokenizer files are loaded from the directory
set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.llm.block_search import build_block_index, quantize, top_k
from closecall.llm.byte_bpe import load_decoder, load_encoder
from closecall.llm.corpus import read_table, sanitize_text, word_count
from closecall.llm.frames import apply_kernel, materialize
from closecall.llm.html_text import extract_text
from closecall.llm.jaccard_join import jaccard_components
from closecall.llm.licenses import scan_licenses
from closecall.llm.mixing import plan_mix
from closecall.llm.pieces import to_object_array
from closecall.llm.quality_rules import evaluate_quality
from closecall.llm.token_counts import count_tokens
from closecall.llm.token_shards import read_token_shards, write_tokenized
from closecall.llm.toxicity import THRESHOLD, learn_insults, score_toxicity
from closecall.session import new_scratch_path

MIX_OPTIONS = {"weights": (5, 2, 1), "total_share": 1.5, "max_copies": 2}
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT = 2
QUERY_ID_MODULUS = 100
# Token ids are hashed as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    """Return whether a document is in the 25% test split of the toxicity labels."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels, used to learn the toxicity lexicon."""
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and count matched clauses per document, using a lexicon learned from 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, learn_insults(docs, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_clauses").alias("n_clauses"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus with source weights 5:2:1; ``taken`` is the words sampled per document."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "word-counts"
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_mix(sizes, size="size", **MIX_OPTIONS).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "inclusion",
        "copies",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return top_k(quantize(queries), build_block_index(quantize(embeddings)))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licenses, their strictest category, and its findings as JSON."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.to_json("license_findings").alias("findings"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    counted = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )
    return counted.select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.75 on 5-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its layout."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset, length and checksum."""
    shard_dir = new_scratch_path(spark, "token-shards")
    write_tokenized(
        read_table(spark, data_dir, "documents"),
        shard_dir,
        tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return read_token_shards(spark, shard_dir, TOKEN_ID_DTYPE).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / np.dtype(TOKEN_ID_DTYPE).itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks_path = tokenizer_path(BYTE_RANKS)
    encode = load_encoder(spark, ranks_path)
    decode = load_decoder(spark, ranks_path)
    result_type = pa.struct(
        {
            "n_tokens": pa.int64(),
            "ids_sha256": pa.string(),
            "decoded_sha256": pa.string(),
        }
    )

    def compute_digests(ids: np.ndarray, decoded: bytes) -> tuple[int, str, str]:
        return len(ids), sha256(ids).hexdigest(), sha256(decoded).hexdigest()

    # Encode, decode and hash in one worker call to avoid serializing the ids to Spark and back between steps.
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        ids_per_text = np.split(
            ids.values.to_numpy().astype(TOKEN_ID_DTYPE), ids.offsets.to_numpy()[1:]
        )
        return pa.array(
            map(compute_digests, ids_per_text, to_object_array(decode(ids))),
            result_type,
        )

    result = apply_kernel(
        spark, round_trip, sanitize_text("text"), result_type, gather=True
    ).alias("result")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", result)
        .select("doc_id", "result.*")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its language's certified cutoffs."""
    results = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select("doc_id", *metric_cols, "base_failed", "kept", "failed_rules")
