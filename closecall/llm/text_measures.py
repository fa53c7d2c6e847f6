"""Text metrics for the quality rules, computed with per-row Spark expressions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions.columns import bind_once, with_column_once
from closecall.llm.corpus import WORD_PATTERN, split_words
from closecall.llm.frames import unused_column_name, with_struct_fields

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def _count_repeated_lines(text: Column) -> Column:
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        nonblank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, found by sorting the n-grams and comparing adjacent ones."""
    n_ngrams = F.size(tokens) - (REPEAT_WINDOW - 1)
    offsets = range(REPEAT_WINDOW)

    def build_ngram(pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *[tokens[pos + offset] for offset in offsets]).alias(
                "words"
            ),
            pos.alias("at"),
        )

    def count_covered_words(ordered: Column) -> Column:
        dup_indices = F.filter(
            F.sequence(F.lit(1), n_ngrams - 1),
            lambda i: ordered[i]["words"] == ordered[i - 1]["words"],
        )
        covered = F.transform(
            dup_indices,
            lambda i: F.array(
                *[ordered[j]["at"] + k for j in (i - 1, i) for k in offsets]
            ),
        )
        return F.size(F.array_distinct(F.flatten(covered)))

    ngrams = F.transform(
        F.sequence(F.lit(0), n_ngrams - 1), lambda pos: build_ngram(pos)
    )
    return F.when(
        n_ngrams > 1, bind_once(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the following metrics over each full text to ``docs``, replacing columns with the same names.

    - ``n_words`` and ``word_chars``: words, and the code points in them
    - ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>``, and uppercase letters
    - ``n_lines`` and ``n_dup_lines``: lines, and non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once

    A null text is treated as empty: it has one line, and its other counts are 0.
    """
    text_or_empty = F.coalesce(F.col(text), F.lit(""))

    def build_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.char_length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text_or_empty, F.lit(SYMBOL)),
            "n_dup_lines": _count_repeated_lines(text_or_empty),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_capitals": F.regexp_count(text_or_empty, F.lit(r"\p{Lu}")),
            "n_lines": F.size(F.split(text_or_empty, "\n")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    metrics_col = unused_column_name(docs, "measures")
    return with_struct_fields(
        with_column_once(
            docs, metrics_col, bind_once(split_words(text), build_metrics)
        ),
        F.col(metrics_col),
    ).drop(metrics_col)
