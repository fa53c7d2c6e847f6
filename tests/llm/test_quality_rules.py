"""Test text metrics against a reference implementation, and certified cutoffs against their false rejection bound."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from closecall.llm import queries
from closecall.llm.corpus import WORD_PATTERN, read_table
from closecall.llm.quality_rules import (
    apply_cutoffs,
    binomial_tail,
    certify_cutoffs,
    drop_low_quality,
)
from closecall.llm.text_measures import measure_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    make_labels,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_query_plan

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "x\r\nx\n \n \nx"]
    texts += ["".join(rng.choices("aA#  \n", k=rng.randint(0, 60))) for _ in range(300)]
    metrics_df = measure_texts(
        with_conflicting_columns(make_documents(spark, texts), "n_words", "_measures")
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(metrics_df))
    assert_rows(
        metrics_df.select("doc_id", *COUNT_COLUMNS),
        [(n, *reference_counts(text)) for n, text in enumerate(texts)],
    )


def test_binomial_tail_matches_exact_value(spark):
    cases = [(0, 1), (0, 86), (1, 1), (3, 200), (50, 1000), (900, 20_000)]
    rate = Fraction(1, 20)
    tails_df = spark.createDataFrame(cases, "k bigint, n bigint").select(
        "*", binomial_tail(F.col("k"), F.col("n"), 0.05)
    )
    for k, n, tail in tails_df.collect():
        exact = sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) * rate**n
        assert tail == pytest.approx(float(exact), rel=1e-9)


def test_cutoffs_bound_false_rejections_per_stratum_when_classes_overlap(spark):
    rng, rows, label_rows = random.Random(0), [], []
    # Stratum -> (number of labelled documents, mean symbols per 1,000 words in a good document).
    for stratum, (n_labelled, baseline) in {
        "prose": (3000, 100),
        None: (3000, 500),
        "rare": (40, 100),
    }.items():
        for n in range(8000):
            is_good = n % 5 < 2
            n_symbols = max(int(rng.gauss(baseline + (0 if is_good else 100), 50)), 0)
            label_rows += [(len(rows), int(is_good), 0)] * (n < n_labelled)
            rows.append((len(rows), stratum, rng.getrandbits(60), n_symbols, is_good))
    ground_truth_df = spark.createDataFrame(
        rows,
        "doc_id long, stratum string, text_hash long, n_symbols long, good boolean",
    )
    baseline = {
        "n_words": 1000,
        "word_chars": 5000,
        "n_capitals": 0,
        "n_dup_lines": 0,
        "n_lines": 1,
        "n_repeat_words": 0,
    }
    metrics_df = ground_truth_df.withColumns(
        {name: F.lit(value) for name, value in baseline.items()}
    )

    cutoffs_df = certify_cutoffs(
        metrics_df.drop("good"), make_labels(spark, label_rows)
    )
    certified = {row["stratum"]: row for row in cutoffs_df.collect()}
    assert set(certified) == {"prose", None} and all(
        row["p_value"] <= 0.05 / 3 for row in certified.values()
    )
    assert (
        certified["prose"]["cutoffs"][0]["cutoff"]
        < 0.25
        < certified[None]["cutoffs"][0]["cutoff"]
    )
    rates_df = (
        apply_cutoffs(metrics_df, cutoffs_df)
        .groupBy("stratum", "good")
        .agg(F.avg(F.expr("int(NOT kept)")))
    )
    rejection_rates = {
        (stratum, is_good): rate for stratum, is_good, rate in rates_df.collect()
    }
    assert rejection_rates["rare", True] == rejection_rates["rare", False] == 0
    assert all(
        0 < rejection_rates[stratum, True] <= 0.05
        and rejection_rates[stratum, False] > 0.3
        for stratum in certified
    )


def test_falls_back_to_base_rules_without_labels(spark):
    half_repeated = " ".join(generate_words(1, 50) + generate_words(2, 25) * 2)
    valid_texts = [
        " ".join(generate_words(0, 50)),
        " ".join(generate_words(0, 50)),
        half_repeated,
    ]
    texts = [
        *valid_texts,
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 49)),
        half_repeated.split(" ", 1)[1],
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids=[None, 1] * 10, lang=None),
        "kept",
        "stratum",
        "text_hash",
    )
    assert_rows(
        drop_low_quality(docs, make_labels(spark, [(None, None, None)])),
        docs.where(F.col("text").isin(valid_texts)),
    )
    assert drop_low_quality(make_documents(spark, []), make_labels(spark, [])).isEmpty()


def test_quality_verdicts_on_input_documents(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    expected = [
        (row["doc_id"], *reference_counts(row["text"]))
        for row in read_input_rows(data_dir, "documents")
    ]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected]
    assert_rows(verdicts_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    labelled_df = verdicts_df.where("NOT base_failed").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.95 and retention_rates[0] < 0.6
