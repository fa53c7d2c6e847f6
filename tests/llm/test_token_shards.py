"""Round-trip tests for Simple-8b encoding and token shard files."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given as given_examples
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from closecall.llm import queries
from closecall.llm.queries import WORD_TOKENIZER, tokenizer_path
from closecall.llm.simple8b import (
    BLOCK_SIZE,
    SELECTOR_COUNTS,
    SELECTOR_BIT_WIDTHS,
    pack,
    unpack,
)
from closecall.llm.token_shards import (
    Shard,
    read_token_shards,
    write_token_ids,
    write_tokenized,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, settings

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 300)), max_size=8)


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_pack_words(block):
    while block:
        if not 0 <= block[0] < 2**60 - 1:
            yield from (
                2**64 - 1,
                15 << 60 | block[0] % 2**64 >> 32,
                15 << 60 | block[0] % 2**32,
            )
            block = block[1:]
            continue
        for selector, (count, width) in enumerate(
            zip(SELECTOR_COUNTS.tolist(), SELECTOR_BIT_WIDTHS)
        ):
            if len(block) >= count and all(
                0 <= value < 2**width for value in block[:count]
            ):
                yield selector << 60 | sum(
                    value << lane * width for lane, value in enumerate(block[:count])
                )
                block = block[count:]
                break


@given_examples(RUNS)
@example_settings(deadline=None)
def test_pack_is_greedy_per_block_and_round_trips(runs):
    rng = np.random.default_rng(0)
    parts = [
        rng.integers(0, 2**width - 1, length, np.uint64, endpoint=True)
        for width, length in runs
    ]
    values = np.concatenate(
        [*parts, np.array([2**60 - 2, 2**60 - 1] if runs else [], np.uint64)]
    ).view(np.int64)
    blocks = [
        list(reference_pack_words(values[start : start + BLOCK_SIZE].tolist()))
        for start in range(0, len(values), BLOCK_SIZE)
    ]
    words, sizes = pack(values)
    assert words.tolist() == sum(blocks, []) and sizes.tolist() == [
        len(block) for block in blocks
    ]
    assert np.array_equal(unpack(words), values)


def test_shards_are_sorted_by_doc_id_and_support_random_access(spark, tmp_path):
    rng = np.random.default_rng(1)
    output_dir = str(tmp_path / "with space")
    rows = [
        (int(key) - 50, rng.integers(0, 50_000, key * 7).tolist())
        for key in rng.permutation(200)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        tokens_df = spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>")
        manifest = write_token_ids(tokens_df, output_dir).orderBy("shard").collect()
    expected_tokens = [token for _, ids in sorted(rows) for token in ids]
    assert len(manifest) > 1 and sum(row["n_tokens"] for row in manifest) == len(
        expected_tokens
    )
    for row in manifest:
        shard = Shard(f"{output_dir}/{row['file']}")
        offset = row["start"]
        size = row["n_tokens"]
        for start, end in ((0, size), (size // 3, size // 2), (size, size)):
            assert (
                shard.ids(start, end).tolist()
                == expected_tokens[offset + start : offset + end]
            )

    # Simulate a partial file left by a task that failed mid-write.
    Path(output_dir, "shards", "000000-lost.s8b").write_bytes(bytes(64))
    with pytest.raises(ValueError, match="not a complete"):
        Shard(f"{output_dir}/shards/000000-lost.s8b")
    assert_rows(read_token_shards(spark, output_dir).drop("start"), rows)
    with pytest.raises(AnalysisException):
        write_token_ids(tokens_df, output_dir)


def test_round_trip_handles_nulls_duplicates_and_64_bit_ids(spark, tmp_path):
    rows = [
        (5, [2**63 - 1, -7, None]),
        (None, [1]),
        (3, None),
        (4, [9]),
        (4, [9]),
        (0, []),
    ]
    tokens_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id int, token_ids array<bigint>"),
        "content",
        "start",
    )
    write_token_ids(tokens_df, str(tmp_path))
    expected = [
        (None, 0, [1]),
        (0, 1, []),
        (3, 1, []),
        (4, 1, [9]),
        (4, 2, [9]),
        (5, 3, [2**63 - 1, -7, -1]),
    ]
    assert_rows(read_token_shards(spark, str(tmp_path)), expected)
    with pytest.raises(PythonException, match="don't fit"):
        read_token_shards(spark, str(tmp_path), "<u4").collect()


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_reference_tokenizer(spark, tmp_path, name):
    write_tokenized(
        make_documents(spark, EDGE_CASE_TEXTS),
        str(tmp_path),
        tokenizer_path(name),
        end_id=2,
    )
    rows = read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    encode = load_reference_encoder(name)
    assert [row["token_ids"] for row in rows] == [
        [*encode(text), 2] for text in EDGE_CASE_TEXTS
    ]


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_tokenized(
        make_documents(spark, []), str(tmp_path), tokenizer_path(WORD_TOKENIZER)
    ).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()


def test_token_shards_on_input_documents(spark, data_dir):
    expected = []
    offset = 0
    encode = load_reference_encoder(WORD_TOKENIZER)
    for row in sorted(
        read_input_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*encode(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows(queries.token_shards(spark, data_dir), expected)
