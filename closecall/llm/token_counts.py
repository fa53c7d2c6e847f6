"""Count tokens for a SentencePiece BPE model without materializing the tokens.

A text starts as one symbol per character, or one per byte for out-of-vocabulary characters. Each
merge removes one symbol, so the token count is the initial symbol count minus the merge count. No merge
can span two characters that are never adjacent in a vocabulary piece, so texts are split at those
boundaries and each distinct segment is merged only once.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from closecall.llm.corpus import sanitize_text
from closecall.llm.frames import Kernel, apply_kernel, cache_kernel_per_worker
from closecall.llm.merging import merge_pairs
from closecall.llm.pieces import cut, to_object_array, lengths_to_offsets, remembering

NUM_CODE_POINTS = 0x110000

# The first code points whose UTF-8 encoding takes two, three and four bytes.
UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _build_merge_tables(model: bytes) -> dict:
    """Build the keyword arguments for ``_build_token_counter``; their size depends on the model's vocabulary."""
    processor = SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    reserved_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
    scores = {
        processor.id_to_piece(i): processor.get_score(i)
        for i in ids
        if not any(check(i) for check in reserved_checks)
    }
    alphabet = sorted(
        {character for piece in scores if len(piece) > 1 for character in piece}
    )
    if (
        not any(map(processor.is_byte, ids))
        or any(map(processor.is_unused, ids))
        or set(alphabet) - set(scores)
    ):
        raise ValueError(
            "Token counts need a BPE model with byte fallback and its whole vocabulary"
        )
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }

    symbol_counts = 1 + np.searchsorted(
        UTF8_LENGTH_THRESHOLDS, np.arange(NUM_CODE_POINTS), side="right"
    ).astype(np.uint8)
    symbol_counts[[ord(piece) for piece in scores if len(piece) == 1]] = 1
    char_ids = np.zeros(NUM_CODE_POINTS, np.min_scalar_type(len(alphabet)))
    char_ids[_to_code_points("".join(alphabet))] = np.arange(1, len(alphabet) + 1)
    bigrams = char_ids[
        _to_code_points(
            "".join(
                {piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)}
            )
        )
    ]
    is_boundary = np.ones((len(alphabet) + 1,) * 2, bool)
    is_boundary[bigrams[0::2], bigrams[1::2]] = False
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    return {
        "model": model,
        "ranks": ranks,
        "symbols": symbol_counts,
        "letters": char_ids,
        "apart": is_boundary,
    }


def _build_token_counter(
    model: bytes,
    ranks: dict,
    symbols: np.ndarray,
    letters: np.ndarray,
    apart: np.ndarray,
) -> Kernel:
    """Build a kernel that counts the tokens in each text.

    ``symbols`` and ``letters`` map a code point to its initial symbol count and its character id.
    ``apart`` flags the pairs of character ids that no merge can span.
    """
    normalize = SentencePieceProcessor(model_proto=model).normalize

    @remembering
    def count_merges(segments: pa.Array) -> pa.Array:
        return pa.array(
            [
                merge_pairs(segment.decode("utf-32-le"), ranks.get)[0]
                for segment in to_object_array(segments)
            ],
            pa.int32(),
        )

    def count_batch(texts: pa.Array) -> pa.Array:
        normalized = [normalize(text) for text in texts.to_pylist()]
        code_points = _to_code_points("".join(normalized))
        offsets = lengths_to_offsets([len(text) for text in normalized])
        char_ids = letters[code_points]
        segments = cut(code_points, offsets, apart[np.roll(char_ids, 1), char_ids])
        encoded = segments.values.dictionary_encode()
        merge_counts = count_merges(encoded.dictionary).take(encoded.indices).to_numpy()
        initial_counts = np.array(
            [
                counts.sum()
                for counts in np.split(symbols[code_points], offsets[1:])[:-1]
            ],
            np.int64,
        )
        return pa.array(
            initial_counts
            - np.diff(lengths_to_offsets(merge_counts)[segments.offsets.to_numpy()])
        )

    return count_batch


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` to ``docs``: the token count of each full text under the BPE model at ``model_path``.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. A null or
    empty text has 0 tokens. Rows are counted independently and without a shuffle, so duplicates are
    preserved and other columns have no effect. An existing ``n_tokens`` column is replaced.
    """
    spark = docs.sparkSession
    counter = cache_kernel_per_worker(
        spark,
        _build_token_counter,
        **_build_merge_tables(Path(model_path).read_bytes())
    )
    return docs.withColumn(
        "n_tokens",
        apply_kernel(spark, counter, sanitize_text(text), pa.int64(), gather=True),
    )
