"""Binary shard files of Simple-8b encoded token ids, sorted by document id.

A folder contains ``shards/*.s8b`` and a Parquet ``manifest``. A shard is a sequence of little-endian
64-bit integers:

    Simple-8b encoded words
    word offset of each block, plus the end offset
    id of each document
    token offset of each document, plus the end offset
    footer: counts of words, blocks, documents and leading null document ids, then the magic number

Each task attempt writes a uniquely named file, and Spark commits a manifest listing only the
successful attempts. Orphaned files from lost executors are therefore never read.
"""

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closecall.llm.corpus import sanitize_text
from closecall.llm.frames import (
    Kernel,
    group_batches,
    limit_arrow_batch_size,
    cache_kernel_per_worker,
)
from closecall.llm.pieces import (
    TOKEN_IDS_TYPE,
    split_at_word_boundaries,
    to_object_array,
    lengths_to_offsets,
    remembering,
    slice_bytes,
    encode_row_pieces,
)
from closecall.llm.simple8b import BLOCK_SIZE, pack, unpack
from closecall.operators.skew import task_count
from closecall.sources.folders import Folder

MAGIC = int.from_bytes(b"S8B-512\n", "little")
FOOTER_FIELDS = 5
SHARD_COLUMNS = "file string, shard int, n_documents bigint, n_tokens bigint"

# Approximate number of token ids decoded per read. Longer documents are decoded in full.
IDS_PER_READ = 1 << 18

# Pre-tokenizer for vocabularies with end-of-word markers. It drops whitespace, so words encode independently.
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that never use context across word boundaries.
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# A rare token that delimits the words batched into a single tokenizer call.
WORD_SEPARATOR = "^"
WORDS_PER_CALL = 128


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether encoding the output of ``split_at_word_boundaries`` matches encoding the full text."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            definition[component].get(sequence_key, [definition[component]])
            if definition[component]
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens = definition["added_tokens"]
    return (
        pre_tokenizers[:1] == [WORD_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            step in WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            token["single_word"] or set(token["content"]) & set(" \n.,")
            for token in added_tokens
        )
    )


def _build_tokenizer(definition: str, word_by_word: bool) -> Kernel:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark allocates one core per task.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Iterable[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                list(texts), add_special_tokens=False
            )
        ]

    [separator_ids] = encode([WORD_SEPARATOR])
    if not word_by_word or len(separator_ids) != 1:
        return lambda texts: pa.array(
            [encode([text])[0] for text in texts.to_pylist()], TOKEN_IDS_TYPE
        )

    def encode_word_batch(words: tuple[str, ...]) -> pa.ListArray:
        ids = np.array(encode([f" {WORD_SEPARATOR} ".join(words)])[0], np.int32)
        separator_indices = np.flatnonzero(ids == separator_ids[0])
        if len(separator_indices) != len(words) - 1:
            return pa.array(encode(words), TOKEN_IDS_TYPE)
        end_offsets = np.append(separator_indices, len(ids)) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32),
            np.delete(ids, separator_indices),
        )

    @remembering
    def encode_words(words: pa.Array) -> pa.ListArray:
        word_batches = batched(
            to_object_array(pc.ascii_trim(words.cast(pa.large_string()), " ")),
            WORDS_PER_CALL,
        )
        return pa.chunked_array(
            map(encode_word_batch, word_batches), TOKEN_IDS_TYPE
        ).combine_chunks()

    return lambda texts: encode_row_pieces(
        split_at_word_boundaries(texts), encode_words
    )


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        uri
        if uri.startswith("/")
        else quote(uri.replace("s3a://", "s3://"), safe="/:@")
    )


class Shard:
    """Random-access reader for a shard file at an absolute path or URI. Does not require a Spark session."""

    def __init__(self, uri: str):
        self._files, self._path = _locate(uri)
        size = self._files.get_file_info(self._path).size or 0
        if (
            size % 8
            or size < 8 * FOOTER_FIELDS
            or self._read(size // 8 - 1, 1)[0] != MAGIC
        ):
            raise ValueError(f"{uri} is not a complete token shard")
        n_words, n_blocks, n_documents, self.n_unnamed, _ = self._read(
            size // 8 - FOOTER_FIELDS, FOOTER_FIELDS
        )
        index = self._read(n_words, n_blocks + 2 * n_documents + 2)
        self._blocks, self.doc_ids, self.offsets = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_documents]
        )

    def _read(self, word_offset: int, count: int) -> np.ndarray:
        with self._files.open_input_file(self._path) as file:
            return np.frombuffer(file.read_at(8 * count, 8 * word_offset), "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, end)``, reading only the blocks that contain them."""
        word_start, word_end = self._blocks[
            [start // BLOCK_SIZE, -(-end // BLOCK_SIZE)]
        ]
        return unpack(self._read(word_start, word_end - word_start).view("<u8"))[
            start % BLOCK_SIZE :
        ][: end - start]


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, to_ids: Kernel, end_id: int | None
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted partition to a new shard file and yield its manifest entry."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shards/{shard_id:06d}-{uuid.uuid4().hex}.s8b"
    filesystem, path = _locate(f"{folder}/{file_name}")
    doc_ids = []
    doc_lengths = []
    block_sizes = []
    n_null_ids = 0
    buffered_ids = np.empty(0, np.int64)
    with filesystem.open_output_stream(path) as file:

        def write_blocks(ids: np.ndarray) -> None:
            words, sizes = pack(ids)
            file.write(words.astype("<u8", copy=False))
            block_sizes.append(sizes)

        for batch in map(
            pa.concat_batches, group_batches(chain([first_batch], batches))
        ):
            id_lists = to_ids(batch["content"])
            ids, lengths = (
                id_lists.flatten().fill_null(-1).to_numpy(),
                id_lists.value_lengths().fill_null(0).to_numpy(),
            )
            if end_id is not None:
                ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
            doc_ids.append(np.array(batch["doc_id"].fill_null(0)))
            doc_lengths.append(lengths)
            n_null_ids += batch["doc_id"].null_count
            buffered_ids = np.concatenate([buffered_ids, ids])
            full_blocks, buffered_ids = np.split(
                buffered_ids, [len(buffered_ids) // BLOCK_SIZE * BLOCK_SIZE]
            )
            write_blocks(full_blocks)
        write_blocks(buffered_ids)

        block_offsets = lengths_to_offsets(np.concatenate(block_sizes))
        doc_offsets = lengths_to_offsets(np.concatenate(doc_lengths))
        footer = [
            block_offsets[-1],
            len(block_offsets) - 1,
            len(doc_offsets) - 1,
            n_null_ids,
            MAGIC,
        ]
        file.write(
            np.concatenate([block_offsets, *doc_ids, doc_offsets, footer]).astype("<i8")
        )
    counts = {"n_documents": [len(doc_offsets) - 1], "n_tokens": doc_offsets[-1:]}
    yield pa.record_batch(
        {"file": [file_name], "shard": pa.array([shard_id], pa.int32()), **counts}
    )


def _write(
    df: DataFrame, content: Column, folder: str, to_ids: Kernel, end_id: int | None
) -> DataFrame:
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    output_folder = Folder(spark, folder)
    output_folder.create("shards")
    sort_keys = ("doc_id", F.xxhash64("content"))
    df = df.select(
        F.col("doc_id").cast("long").alias("doc_id"), content.alias("content")
    )
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_df.mapInArrow(
        partial(_write_shard, folder=output_folder.path, to_ids=to_ids, end_id=end_id),
        SHARD_COLUMNS,
    )
    # The unpartitioned window is safe because it holds only one row per task.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", start_offset).write.parquet(
        output_folder.path_of("manifest")
    )
    return read_manifest(spark, folder)


def write_token_ids(
    df: DataFrame,
    folder: str,
    token_ids_col: str = "token_ids",
    end_id: int | None = None,
) -> DataFrame:
    """Write each row's token ids, plus an optional ``end_id``, to shards in ``folder`` and return the manifest.

    Rows are sorted by ``doc_id``, nulls first. Rows with a duplicate ``doc_id`` are all written,
    ordered by content hash. A null array is an empty document and a null token id is written as -1.
    Empty input produces an empty manifest, other columns are ignored, and completed output is never
    overwritten. Executors access the folder through PyArrow, so it must be on shared storage.
    """
    return _write(
        df, F.col(token_ids_col).cast("array<bigint>"), folder, lambda ids: ids, end_id
    )


def write_tokenized(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and write them to shards as in ``write_token_ids``.

    Uses the ``tokenizers`` definition at ``tokenizer_path``. No special tokens are added, and null
    text is treated as empty. Tokenization runs after the sort because text is smaller than its token ids.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    word_by_word = _supports_wordwise_encoding(json.loads(definition))
    tokenize = cache_kernel_per_worker(
        docs.sparkSession,
        _build_tokenizer,
        definition=definition,
        word_by_word=word_by_word,
    )
    return _write(docs, sanitize_text(text_col), folder, tokenize, end_id)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's ``file``, ``shard``, ``n_documents``, ``n_tokens`` and ``start`` (global token offset)."""
    return spark.read.schema(f"{SHARD_COLUMNS}, start bigint").parquet(
        Folder(spark, folder).path_of("manifest")
    )


def _slice_documents(
    ids: np.ndarray, offsets: np.ndarray, dtype: str | None
) -> pa.Array:
    if dtype is None:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
    cast_ids = ids.astype(dtype)
    if not np.array_equal(cast_ids, ids):
        raise OverflowError(f"Some ids don't fit the type {dtype}")
    return slice_bytes(cast_ids, offsets).cast(pa.binary())


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, dtype: str | None
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = Shard(f"{folder}/{entry['file']}")
        _, chunk_starts = np.unique(
            shard.offsets[:-1] // IDS_PER_READ, return_index=True
        )
        for doc_start, doc_end in pairwise([*chunk_starts, len(shard.doc_ids)]):
            offsets = shard.offsets[doc_start : doc_end + 1]
            ids = _slice_documents(
                shard.ids(offsets[0], offsets[-1]), offsets - offsets[0], dtype
            )
            doc_ids = pa.array(
                shard.doc_ids[doc_start:doc_end],
                mask=np.arange(doc_start, doc_end) < shard.n_unnamed,
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "token_ids": ids,
                }
            )


def read_token_shards(
    spark: SparkSession, folder: str, dtype: str | None = None
) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    Token ids are returned as an array or, given a NumPy ``dtype`` such as ``<u4``, as the raw bytes
    that a data loader would memory-map.
    """
    manifest = read_manifest(spark, folder)
    read_partition = partial(
        _read_shards, folder=Folder(spark, folder).path, dtype=dtype
    )
    schema = f"doc_id bigint, start bigint, token_ids {'binary' if dtype else 'array<bigint>'}"
    return manifest.repartition(task_count(manifest)).mapInArrow(read_partition, schema)
