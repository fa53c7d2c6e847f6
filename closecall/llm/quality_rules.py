"""Quality rules with cutoffs certified to bound the false rejection rate, using only Spark expressions.

The method is Learn then Test (Angelopoulos et al., 2021). Labelled texts are split into two sets.

1. The tuning set proposes, per stratum and rule, the cutoff that best separates bad from good texts.
2. The holdout set tests all rules of a stratum jointly, at those cutoffs and at progressively more
   lenient ones. A setting is certified if an exact binomial test on its false rejections rules out a
   true rate above the limit. The strictest certified setting is used.

The settings of a stratum are nested, so they form a fixed-sequence test that needs no multiple-testing
correction. The error budget is split equally across strata (Bonferroni). At the given confidence, the
rejection limit therefore holds in all strata simultaneously, among good documents that pass the base
rules. Strata with too few labels to certify a setting fall back to the base rules alone.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.llm.frames import (
    filter_by_keys,
    unused_column_name,
    materialize,
    with_lookup,
)
from closecall.llm.text_measures import measure_texts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Number of equal steps between a rule's strict and lenient cutoffs.
CUTOFF_STEPS = 64
# One in this many labelled texts goes to the tuning set; the rest form the holdout set.
TUNING_SPLIT_MODULUS = 4
# Tuning cost of rejecting a good document, relative to keeping a bad one.
GOOD_DOCUMENT_WEIGHT = 3


class Rule(NamedTuple):
    """A threshold on ``signal``, a SQL expression over text metrics, tuned between ``strict`` and ``lenient``."""

    name: str
    signal: str
    strict: float
    lenient: float


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.0, 1.0),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.05, 0.95),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.9),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.1, 0.5),
    Rule("long_words", "try_divide(word_chars, n_words)", 6.0, 22.0),
    Rule("short_words", "try_divide(word_chars, n_words)", 4.0, 1.0),
)


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _first_passing_steps(rules: Sequence[Rule]) -> Column:
    """Map each rule name to the first step at which the text passes, or ``CUTOFF_STEPS + 1`` if it never does."""

    def first_passing_step(rule: Rule) -> Column:
        steps = F.ceil(
            (F.expr(rule.signal) - rule.strict)
            / (rule.lenient - rule.strict)
            * CUTOFF_STEPS
        )
        return F.least(F.greatest(steps, F.lit(0)), F.lit(CUTOFF_STEPS + 1))

    return F.map_from_arrays(
        F.lit([rule.name for rule in rules]), F.array(*map(first_passing_step, rules))
    )


def binomial_tail(failures: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most ``failures`` in ``trials``, using Horner's rule in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        scaled = acc + F.log((trials - k + 1) / k * (rate / (1 - rate)))
        return F.greatest(scaled, F.lit(0.0)) + F.log1p(F.exp(-F.abs(scaled)))

    log_sum = F.when(
        failures > 0, F.aggregate(F.sequence(failures, F.lit(1)), F.lit(0.0), add_term)
    ).otherwise(0.0)
    return F.exp(trials * F.log1p(F.lit(-rate)) + log_sum)


def _explode_steps() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(CUTOFF_STEPS)))


def _propose_cutoffs(tuning: DataFrame) -> DataFrame:
    """Return each stratum's best ``steps`` for rules with positive gain, breaking ties by the median step."""
    gain = F.when(F.col("good"), -GOOD_DOCUMENT_WEIGHT).otherwise(1)
    counts = tuning.select(
        "stratum", gain.alias("gain"), F.explode("levels").alias("rule", "level")
    )
    counts = counts.groupBy("stratum", "rule", "level").agg(F.sum("gain").alias("gain"))
    rejected = counts.withColumn("step", _explode_steps()).where(
        F.col("level") > F.col("step")
    )
    gains = (
        rejected.groupBy("stratum", "rule", "step")
        .agg(F.sum("gain").alias("gain"))
        .where(F.col("gain") > 0)
    )
    ranked = gains.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("stratum", "rule").orderBy(F.desc("gain"))),
    )
    best = ranked.where(F.col("rank") == 1).groupBy("stratum", "rule")
    selected = best.agg(
        F.sort_array(F.collect_list("step"))[(F.count("*") / 2).cast("int")].alias(
            "step"
        )
    )
    return selected.groupBy("stratum").agg(
        F.sort_array(F.collect_list(F.struct("rule", "step"))).alias("steps")
    )


def _count_false_rejections(holdout: DataFrame, proposals: DataFrame) -> DataFrame:
    """Count good texts rejected by any rule, per stratum and ``slack`` (an offset added to all proposed steps)."""
    good = with_lookup(
        holdout.where("good"), F.col("stratum"), proposals, "proposed"
    ).where("proposed IS NOT NULL")
    excess = F.array_max(
        F.transform("proposed.steps", lambda x: F.col("levels")[x["rule"]] - x["step"])
    )
    counts = good.groupBy(
        "stratum", F.col("proposed.steps").alias("steps"), excess.alias("excess")
    ).count()
    rejected = F.when(F.col("excess") > F.col("slack"), F.col("count")).otherwise(0)
    settings = counts.withColumn("slack", _explode_steps()).groupBy(
        "stratum", "steps", "slack"
    )
    return settings.agg(
        F.sum("count").alias("n_good"), F.sum(rejected).alias("n_rejected")
    )


def certify_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row per certified ``stratum`` with its ``cutoffs``, ``n_good``, ``n_rejected`` and ``p_value``.

    ``metrics`` is the output of ``measure_documents``. ``labels`` maps ``doc_id`` to a ``quality`` of
    1 (good) or 0; other values are ignored. Duplicate texts are not independent trials, so they are
    deduplicated and treated as good if any of their labels is good.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "The rejection limit and the confidence must lie between 0 and 1"
        )
    doc_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    examples = metrics.where(~_fails_base_rules()).join(
        materialize(doc_labels, "judgements"), "doc_id"
    )
    examples = examples.groupBy(*metrics.drop("doc_id").columns).agg(
        F.max("good").alias("good")
    )
    is_tuning = F.pmod("text_hash", F.lit(TUNING_SPLIT_MODULUS)) == 0
    examples = examples.select(
        "stratum",
        "good",
        is_tuning.alias("tunes"),
        _first_passing_steps(rules).alias("levels"),
    )
    examples = materialize(examples, "examples")

    proposals = materialize(_propose_cutoffs(examples.where("tunes")), "proposals")
    tests = _count_false_rejections(examples.where("NOT tunes"), proposals)
    tests = tests.where(F.col("n_rejected") <= max_false_rejection * F.col("n_good"))
    tests = tests.withColumn(
        "p_value",
        binomial_tail(F.col("n_rejected"), F.col("n_good"), max_false_rejection),
    )
    certified = tests.where(F.col("p_value") * proposals.count() <= 1 - confidence)
    stat_cols = ("n_good", "n_rejected", "p_value")
    strictest = certified.groupBy("stratum").agg(
        F.min(F.struct("slack", "steps", *stat_cols)).alias("best")
    )

    bounds = F.create_map(
        *[
            F.lit(item)
            for r in rules
            for item in (r.name, [float(r.strict), float(r.lenient)])
        ]
    )

    def to_cutoff(proposal: Column) -> Column:
        rule = proposal["rule"]
        step = proposal["step"] + F.col("slack")
        value = (
            bounds[rule][0] + (bounds[rule][1] - bounds[rule][0]) * step / CUTOFF_STEPS
        )
        return F.struct(rule.alias("rule"), step.alias("step"), value.alias("cutoff"))

    cutoffs = F.filter(
        F.transform("steps", lambda proposal: to_cutoff(proposal)),
        lambda x: x["step"] <= CUTOFF_STEPS,
    )
    selected = strictest.select("stratum", "best.*").select(
        "stratum", cutoffs.alias("cutoffs"), *stat_cols
    )
    return materialize(selected, "cutoffs")


def measure_documents(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Materialize each row's ``doc_id``, ``stratum``, ``text_hash`` and the metrics from ``measure_texts``."""
    texts = docs.select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        _text_hash(stratum).alias("text_hash"),
        "text",
    )
    return materialize(measure_texts(texts).drop("text"), "measures")


def _text_hash(stratum: str) -> Column:
    return F.xxhash64("text", stratum)


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``base_failed`` and ``kept`` flags and the ``failed_rules`` names to ``metrics``."""
    lookup_col = unused_column_name(metrics, "certified")
    violations = F.filter(
        F.col(lookup_col)["cutoffs"],
        lambda x: _first_passing_steps(rules)[x["rule"]] > x["step"],
    )
    failed_rules = F.coalesce(violations["rule"], F.array().cast("array<string>"))
    result_cols = {
        "base_failed": _fails_base_rules(),
        "kept": ~_fails_base_rules() & (F.size(failed_rules) == 0),
        "failed_rules": failed_rules,
    }
    return (
        with_lookup(metrics, F.col("stratum"), cutoffs, lookup_col)
        .withColumns(result_cols)
        .drop(lookup_col)
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    **limits: float
) -> DataFrame:
    """Compute document metrics, certify cutoffs on the labelled documents and apply them to every row.

    The base rules reject texts with fewer than 50 words, including null and empty texts, and texts
    with over half of their words in repeated n-grams. A null stratum is treated as a separate stratum.
    Rows with a null ``doc_id`` have no label but are still evaluated, as is each duplicate row. A
    signal equal to its cutoff passes. Other columns are ignored, and without labels only the base
    rules apply. ``limits`` are forwarded to ``certify_cutoffs``.
    """
    metrics = measure_documents(docs, stratum)
    return apply_cutoffs(
        metrics, certify_cutoffs(metrics, labels, rules, **limits), rules
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", **options
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that pass ``evaluate_quality`` with the same options."""
    rejected = (
        evaluate_quality(docs, labels, stratum, **options)
        .where("NOT kept")
        .select("doc_id", "text_hash")
    )
    return filter_by_keys(
        docs, [F.col("doc_id"), _text_hash(stratum)], rejected, keep=False
    )
