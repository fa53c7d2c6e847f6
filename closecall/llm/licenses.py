"""License detection using conditional compression.

A candidate block is the window of words around a cue such as "license". It is compressed without a
dictionary, then with each template as a raw Zstandard dictionary: the more of a template the block
contains, the more bytes are saved. The highest-scoring templates are aligned with the block word by
word, and a match is confirmed if there are few differences and none of them changes the meaning.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.llm.corpus import sanitize_text
from closecall.llm.frames import Kernel, apply_kernel, cache_kernel_per_worker
from closecall.llm.license_templates import (
    CATEGORIES,
    CUE_PATTERN,
    DECISIVE_WORDS,
    NEGATIONS,
    TEMPLATES,
    Template,
)

# Captures a word or version number. Numbered list markers are matched but not captured.
TERM = re.compile(r"^[^\w\n]*\d{1,2}[.)](?= +\w)|(\d+(?:\.\d+)+|[^\W_]+)", re.MULTILINE)

# A candidate template must reach these fractions of its maximum savings and of the best template's ratio.
MIN_SAVED_SHARE, MIN_SHARE_OF_BEST = 0.35, 0.65
# Allow at most one difference per this many template words.
WORDS_PER_DIFFERENCE = 4

# These settings disable entropy coding of literals. On a short block, entropy coding affects the
# compressed size more than a matching notice does.
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 4,
    "hash_log": 12,
    "window_log": 17,
}

FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "bytes_saved": pa.int32(),
        "differences": pa.list_(
            pa.struct({"expected": pa.string(), "found": pa.string()})
        ),
        "confirmed": pa.bool_(),
    }
)

Difference = tuple[str | None, str | None]


class Match(NamedTuple):
    """A template aligned with the word range ``[first, last)``. Better matches compare greater."""

    confirmed: bool
    agreement: int
    bytes_saved: int
    template: Template
    first: int
    last: int
    differences: list[Difference]


def _extract_terms(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    matches = [term for term in TERM.finditer(text) if term[1]]
    return [term[1].lower().replace("licenc", "licens") for term in matches], [
        term.span() for term in matches
    ]


def _encode_padded_terms(terms: Sequence[str], pad_byte: bytes = b"\0") -> bytes:
    # Pad both ends because Zstandard finds no matches in the first and last bytes of an input or dictionary.
    return pad_byte * 8 + f" {' '.join(terms)} ".encode() + pad_byte * 24


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        dict_data=raw_dict,
        compression_params=zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS),
    )


def align(
    expected: Sequence[str], block: Sequence[str]
) -> tuple[int, int, list[Difference]]:
    """Return the span of ``block`` with the minimum word-level edit distance to ``expected``, and the edits."""
    positions = np.arange(len(block) + 1)
    block_words = np.array(block, object)
    costs = [np.zeros(len(block) + 1, np.int64)]
    for word in expected:
        row = costs[-1] + 1
        row[1:] = np.minimum(row[1:], costs[-1][:-1] + (block_words != word))
        costs.append(np.minimum.accumulate(row - positions) + positions)
    end = len(block) - int(costs[-1][::-1].argmin())
    i, j, differences = len(expected), end, []
    while i:
        if j and costs[i][j] == costs[i - 1][j - 1] + (expected[i - 1] != block[j - 1]):
            i, j, pair = i - 1, j - 1, (expected[i - 1], block[j - 1])
        elif costs[i][j] == costs[i - 1][j] + 1:
            i, pair = i - 1, (expected[i - 1], None)
        else:
            j, pair = j - 1, (None, block[j - 1])
        if pair[0] != pair[1]:
            differences.append(pair)
    return j, end, differences[::-1]


def _build_scanner(wordings: Sequence[tuple[str, str, str]], cue: str) -> Kernel:
    templates = [Template(*fields) for fields in wordings]
    cue_regex = re.compile(cue, re.IGNORECASE | re.ASCII)
    base_compressor = _build_compressor()
    decisive_words = DECISIVE_WORDS.union(
        *(_extract_terms(template.license)[0] for template in templates)
    ) - {"by"}
    # Templates of similar length share a window that is wide enough on both sides of the cue.
    templates_by_radius: dict[int, list] = {}
    for template in templates:
        expected = _extract_terms(template.text)[0]
        template_bytes, compressor = _encode_padded_terms(expected), _build_compressor(
            _encode_padded_terms(expected, b"\1")
        )
        max_saved = len(base_compressor.compress(template_bytes)) - len(
            compressor.compress(template_bytes)
        )
        templates_by_radius.setdefault(16 * (len(expected) // 13 + 1), []).append(
            (template, expected, compressor, max_saved)
        )

    def changes_meaning(difference: Difference) -> bool:
        return not decisive_words.isdisjoint(difference) or any(
            map(str.isdigit, difference[0] or "")
        )

    def find_matches(terms: list[str], cue_index: int) -> Iterator[Match]:
        for radius, entries in templates_by_radius.items():
            offset = max(cue_index - radius, 0)
            block = terms[offset : cue_index + radius + 1]
            block_bytes = _encode_padded_terms(block)
            base_size = len(base_compressor.compress(block_bytes))
            savings = [
                base_size - len(compressor.compress(block_bytes))
                for _, _, compressor, _ in entries
            ]
            ratios = [
                saved / max(max_saved, 1)
                for saved, (*_, max_saved) in zip(savings, entries)
            ]
            min_ratio = max(MIN_SAVED_SHARE, MIN_SHARE_OF_BEST * max(ratios))
            for (template, expected, *_), saved in compress(
                zip(entries, savings), [ratio >= min_ratio for ratio in ratios]
            ):
                start, end, differences = align(expected, block)
                if len(differences) * WORDS_PER_DIFFERENCE <= len(expected):
                    start, end = offset + start, offset + end
                    negated = start > 0 and terms[start - 1] in NEGATIONS
                    confirmed = not negated and not any(
                        map(changes_meaning, differences)
                    )
                    agreement = len(expected) - 2 * len(differences)
                    yield Match(
                        confirmed, agreement, saved, template, start, end, differences
                    )

    def scan_text(text: str) -> list[tuple]:
        (terms, spans), findings = _extract_terms(text), []
        for cue_match in cue_regex.finditer(text):
            cue_index = max(
                bisect_right(spans, cue_match.start(), key=lambda span: span[0]) - 1, 0
            )
            # Mask matched words so that other notices in the same block can be detected.
            while terms[cue_index] and (
                best := max(
                    find_matches(terms, cue_index),
                    key=lambda match: match[:4],
                    default=None,
                )
            ):
                terms[best.first : best.last] = [""] * (best.last - best.first)
                span = spans[best.first][0], spans[best.last - 1][1]
                findings.append(
                    (
                        *best.template[:2],
                        *span,
                        best.bytes_saved,
                        best.differences,
                        best.confirmed,
                    )
                )
        return sorted(findings, key=lambda finding: finding[2])

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, cue, ignore_case=True), texts, None
        )
        return pa.array(
            [scan_text(text) if text else [] for text in candidates.to_pylist()],
            pa.list_(FINDING_TYPE),
        )

    return scan_batch


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cue: str = CUE_PATTERN,
    text: str = "text",
) -> DataFrame:
    """Add ``license_findings``, the confirmed ``licenses`` and their strictest ``license_category`` to ``docs``.

    Each finding includes its span in code points, the bytes saved by its template, the words that
    differ from the template, and whether it is confirmed. Notices that are negated or changed in
    meaning are not confirmed. Case, punctuation, line breaks and comment markers are ignored.
    Overlapping matches are ranked by confirmation, then word agreement, then bytes saved.

    Null or empty texts and texts without a notice get empty lists and a null category. Each row is
    scanned in full and independently, with no shuffle. Existing output columns are overwritten.
    """
    if missing_cue := [
        template.license
        for template in templates
        if not re.search(cue, template.text, re.IGNORECASE)
    ]:
        raise ValueError(f"The cue would never find the templates of {missing_cue}")
    scanner = cache_kernel_per_worker(
        docs.sparkSession,
        _build_scanner,
        wordings=[tuple(template) for template in templates],
        cue=cue,
    )
    findings = apply_kernel(
        docs.sparkSession, scanner, sanitize_text(text), pa.list_(FINDING_TYPE)
    )
    confirmed = F.filter("license_findings", lambda finding: finding["confirmed"])
    summary = {
        "licenses": F.sort_array(F.array_distinct(confirmed["license"])),
        "license_category": F.get(
            F.array_intersect(F.lit(list(CATEGORIES)), confirmed["category"]), 0
        ),
    }
    return docs.withColumn("license_findings", findings).withColumns(summary)
