"""Toxicity scoring using the clause grammar and an insult lexicon learned from labelled documents.

A match's score is its lexicon weight times its grammar weight. Scores are combined as independent
causes (noisy-OR), both per clause and per document. Each word counts once, at its maximum score,
so length and repetition alone don't make a document toxic.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions.columns import bind_once
from closecall.llm.corpus import sanitize_text
from closecall.llm.frames import (
    Kernel,
    apply_kernel,
    cache_kernel_per_worker,
    unused_column_name,
    materialize,
    with_struct_fields,
)
from closecall.llm.toxicity_grammar import (
    CUE_TO_CLASS,
    CLAUSE_END_CLASSES,
    CUES,
    MATCH_TYPES,
    SEED_INSULTS,
    build_clause_grammar,
)
from closecall.llm.transducers import Transducer

THRESHOLD = 0.3

TOKEN = re.compile(r"""['’]ll\b|[^\W\d_]+(?:['’]t\b)?|[.!?;\n"«»“”]""", re.IGNORECASE)

# A lexicon entry is a whole word, or a prefix of this length followed by "*" that matches longer words.
STEM_LENGTH = 5

# EM settings: iteration count, pseudo-count of non-toxic documents per entry, and minimum weight to keep.
PASSES = 30
PRIOR_CLEAN_TEXTS = 3.0
MIN_WEIGHT = 0.05
SHARE_OF_OTHERS = 0.25

CLAUSE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "score": pa.float64(),
        "cues": pa.list_(pa.string()),
    }
)
SCORE_RESULT_TYPE = pa.struct(
    {"toxicity": pa.float64(), "toxic_clauses": pa.list_(CLAUSE_TYPE)}
)


def _fit_noisy_or(
    doc_indices: np.ndarray,
    entry_indices: np.ndarray,
    doc_freqs: np.ndarray,
    leak: float,
) -> np.ndarray:
    """Estimate each entry's probability of making a document toxic using expectation maximization (EM).

    ``doc_indices`` and ``entry_indices`` pair toxic documents with their candidate entries, and
    ``doc_freqs`` counts all documents containing each candidate. Responsibilities start uniform within
    a document and shift to entries that also explain other documents, so words that merely co-occur
    with insults end near 0. Competing entries are scaled by ``SHARE_OF_OTHERS``, because co-occurring
    insults would otherwise explain each other away.
    """
    responsibilities = 1 / np.bincount(doc_indices)[doc_indices]
    for _ in range(PASSES):
        weights = np.bincount(entry_indices, responsibilities, len(doc_freqs)) / (
            doc_freqs + PRIOR_CLEAN_TEXTS
        )
        log_p_inactive = np.log1p(-SHARE_OF_OTHERS * weights[entry_indices])
        p_others_inactive = (1 - leak) * np.exp(
            np.bincount(doc_indices, log_p_inactive)[doc_indices] - log_p_inactive
        )
        responsibilities = weights[entry_indices] / (
            1 - p_others_inactive * (1 - weights[entry_indices])
        )
    return weights


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_candidates: int = 2_000,
) -> dict[str, float]:
    """Extend the seed lexicon with words and stems, in any language, learned from the ``toxic`` labels.

    Samples at most ``max_examples`` labelled ids by hash and fits weights for the ``max_candidates``
    entries most associated with label 1. Labels other than 0 and 1 are ignored, ids with conflicting
    labels are toxic, and texts are deduplicated. Returns only the seeds if either class is missing.
    """
    doc_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = materialize(
        texts.groupBy(sanitize_text("text").alias("text")).agg(
            F.max("toxic").alias("toxic")
        ),
        "examples",
    )
    n_texts, n_toxic = texts.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    if not 0 < n_toxic < n_texts:
        return dict(SEED_INSULTS)

    def with_stems(words: Column) -> Column:
        long_words = F.filter(words, lambda word: F.length(word) > STEM_LENGTH)
        return F.array_union(
            words,
            F.transform(
                long_words, lambda word: F.concat(word[1:STEM_LENGTH], F.lit("*"))
            ),
        )

    entries = bind_once(
        F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)),
        with_stems,
    )
    doc_entries = texts.withColumn("example", F.xxhash64("text")).select(
        "example", "toxic", F.explode(entries).alias("entry")
    )
    counts = doc_entries.groupBy("entry").agg(
        F.count("*").alias("holders"), F.sum("toxic").alias("hits")
    )
    toxic_count = F.col("hits")
    base_rate = n_toxic / n_texts
    precision = toxic_count / F.col("holders")
    candidates = counts.where((toxic_count > 1) & (precision > (1 + base_rate) / 2))
    association = toxic_count * F.log(precision / base_rate)
    candidates = (
        candidates.orderBy(F.desc(association), "entry").limit(max_candidates).collect()
    )
    if not candidates:
        return dict(SEED_INSULTS)

    entry_to_index = {row["entry"]: index for index, row in enumerate(candidates)}
    pairs = (
        doc_entries.where(
            (F.col("toxic") == 1) & F.col("entry").isin(list(entry_to_index))
        )
        .select("example", "entry")
        .toArrow()
    )
    pairs = pairs.sort_by([("example", "ascending"), ("entry", "ascending")])
    weights = _fit_noisy_or(
        np.unique(pairs["example"], return_inverse=True)[1],
        np.array([entry_to_index[entry] for entry in pairs["entry"].to_pylist()]),
        np.array([row["holders"] for row in candidates]),
        leak=base_rate / 10,
    )
    lexicon = {
        entry: round(weight, 6)
        for entry, weight in zip(entry_to_index, weights.tolist())
        if weight >= MIN_WEIGHT
    }
    return lexicon | {
        word: max(weight, lexicon.get(word, 0.0))
        for word, weight in SEED_INSULTS.items()
    }


def _noisy_or(probabilities: Iterable[float]) -> float:
    return 1.0 - math.prod(1.0 - p for p in probabilities)


def _build_scorer(grammar: Transducer, insults: Mapping[str, float]) -> Kernel:
    # Prefilter: every match requires a trigger term, so texts without one score 0 and skip tokenization.
    triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for entry in (*insults, *CUES["violence"].split(), *CUES["harm"].split()):
        triggers.add_word(entry.rstrip("*"))
    triggers.make_automaton()

    def iter_matched_clauses(text: str) -> Iterator[tuple[int, int, dict[str, float]]]:
        state, start, cue_scores = 0, 0, {}
        for token in TOKEN.finditer(text + "\n"):
            word = token[0].lower().replace("’", "'")
            lexicon_weight = insults.get(word, 0.0)
            if len(word) > STEM_LENGTH:
                lexicon_weight += (1.0 - lexicon_weight) * insults.get(
                    f"{word[:STEM_LENGTH]}*", 0.0
                )
            state, output_symbol, weight = grammar[state][
                CUE_TO_CLASS.get(word) or ("insult" if lexicon_weight else "word")
            ]
            if output_symbol in MATCH_TYPES:
                cue, score = (
                    (word, lexicon_weight * weight)
                    if output_symbol == "abuse"
                    else (output_symbol, weight)
                )
                cue_scores[cue] = max(cue_scores.get(cue, 0.0), min(score, 1.0))
            elif output_symbol in CLAUSE_END_CLASSES:
                if cue_scores:
                    yield start, token.start(), cue_scores
                start, cue_scores = token.end(), {}

    def score_text(text: str) -> tuple[float, list]:
        clauses, max_scores = [], {}
        if next(triggers.iter(text.lower()), None):
            for start, end, cue_scores in iter_matched_clauses(text):
                clauses.append(
                    (start, end, _noisy_or(cue_scores.values()), list(cue_scores))
                )
                max_scores |= {
                    cue: max(score, max_scores.get(cue, 0.0))
                    for cue, score in cue_scores.items()
                }
        return _noisy_or(max_scores.values()), clauses

    return lambda texts: pa.array(
        [score_text(text) for text in texts.to_pylist()], SCORE_RESULT_TYPE
    )


def score_toxicity(
    docs: DataFrame, insults: Mapping[str, float] = SEED_INSULTS, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and the ``toxic_clauses`` that contribute to it.

    Each clause has ``start`` and ``end`` code point offsets, a ``score`` and its ``cues``. Scores depend
    only on the full text and the lexicon; null or empty text scores 0 with no clauses. Rows are
    scored independently without a shuffle, and existing columns with the output names are replaced.
    """
    scorer = cache_kernel_per_worker(
        docs.sparkSession,
        _build_scorer,
        grammar=build_clause_grammar(),
        insults=dict(insults),
    )
    return with_struct_fields(
        docs,
        apply_kernel(
            docs.sparkSession, scorer, sanitize_text(text_col), SCORE_RESULT_TYPE
        ),
    )


def drop_toxic(
    docs: DataFrame,
    insults: Mapping[str, float] = SEED_INSULTS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter ``docs`` to rows with toxicity below ``threshold``, leaving their columns unchanged."""
    row_col = unused_column_name(docs, "row")
    scored_df = score_toxicity(docs.withColumn(row_col, F.struct("*")), insults)
    return scored_df.where(F.col("toxicity") < threshold).select(f"{row_col}.*")
