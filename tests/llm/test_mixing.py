"""Tests for Pareto order sampling against a plain sort, and for source targets against iterative redistribution."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from closecall.llm import queries
from closecall.llm.corpus import WORD_PATTERN
from closecall.llm.mixing import RANDOM_DRAW_RANGE, mix_documents, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_query_plan, settings


def reference_targets(sizes, total_share=1.5, max_copies=2):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[position % 3]
        for position, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget, remaining_weight = total_share * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        targets = {
            source: remaining_budget * weights[source] / remaining_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in targets
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def reference_sample(rows, target):
    """Return the number of copies per document id, given one source's ``(doc_id, size, draw)`` rows."""
    total_size = sum(size for _, size, _ in rows)
    base_copies, remainder = divmod(target / total_size, 1)
    scale = remainder * total_size / sum(size * size for _, size, _ in rows)
    copies = {
        doc_id: int(base_copies) + (scale * size >= 1) for doc_id, size, _ in rows
    }
    remaining_budget = target - sum(copies[doc_id] * size for doc_id, size, _ in rows)
    candidates = [
        (u / (1 - u) * (1 - scale * size) / (scale * size), doc_id, size)
        for doc_id, size, u in rows
        if 0 < scale * size < 1
    ]
    for _, doc_id, size in sorted(candidates):
        copies[doc_id] += size / 2 < remaining_budget
        remaining_budget -= size
    return copies


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_sample_is_prefix_of_pareto_order(spark, broadcast_limit):
    sources = ["hot", "hot", "hot", "B", "a", "é", "\uffff", "🙂", None]
    rows = [
        (n, sources[n % 9], 1 + n * n % 997 // (1 + n % 13)) for n in range(4000)
    ] + [(-1, "tiny", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, tokens bigint")
    draw = (
        F.pmod(F.xxhash64(F.lit(0), "doc_id", "size"), F.lit(RANDOM_DRAW_RANGE)) + 0.5
    ) / RANDOM_DRAW_RANGE
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        plan = (
            plan_mix(docs, (5, 2, 1), 1.5, size="tokens")
            .withColumn("draw", draw)
            .collect()
        )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append((row["doc_id"], row["size"], row["draw"]))
    targets = reference_targets(
        {
            source: sum(row[1] for row in source_rows)
            for source, source_rows in by_source.items()
        }
    )
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    expected = {
        doc_id: n
        for source, source_rows in by_source.items()
        for doc_id, n in reference_sample(source_rows, targets[source]).items()
    }
    assert {row["doc_id"]: row["copies"] for row in plan} == expected


def test_sampling_rate_is_proportional_to_priority(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 18000, 'kept', 'unwanted') AS source"
    )
    weights = F.expr("if(source = 'kept', 1, 0)")
    priority = F.col("doc_id") % 3
    plan = plan_mix(docs, weights, 0.27, size=F.lit(1), priority=priority)
    sampling_rates = dict(
        plan.where("source = 'kept'").groupBy(priority).agg(F.avg("copies")).collect()
    )
    assert sampling_rates == pytest.approx({0: 0.0, 1: 0.3, 2: 0.6}, abs=0.02)
    assert_rows(plan.groupBy("source").sum("copies"), [("kept", 5400), ("unwanted", 0)])


def test_mixing_does_not_modify_edge_case_rows(spark):
    sources = [None, "no words", "no words", *["web"] * (len(EDGE_CASE_TEXTS) - 3)]
    docs = make_documents(
        spark,
        EDGE_CASE_TEXTS,
        ids=[None, 1, 2, 3, 4, 4, *range(6, len(EDGE_CASE_TEXTS))],
        source=sources,
    )
    docs = with_conflicting_columns(
        docs, "size", "copies", "target", "_doc", "_of", "weight"
    )
    web_docs = docs.where("source = 'web'")
    assert_rows(
        mix_documents(docs, (1,), total_share=9.0, max_copies=2),
        web_docs.unionAll(web_docs),
    )
    assert mix_documents(make_documents(spark, []), (1,)).isEmpty()


def test_source_mix_query_matches_reference_targets(spark, data_dir):
    mix = queries.source_mix(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(mix))
    sizes = {
        row["doc_id"]: len(re.findall(WORD_PATTERN, row["text"] or ""))
        for row in read_input_rows(data_dir, "documents")
    }
    rows = mix.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert (
        len(rows) == len(sizes)
        and {row["doc_id"]: row["size"] for row in rows} == sizes
    )
    assert all(
        row["source_size"] == source_sizes[row["source"]] and row["copies"] in (0, 1, 2)
        for row in rows
    )
    targets = reference_targets(source_sizes)
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row["size"] for row in rows if row["source"] == source) / 2
        )
    assert_rows(queries.source_mix(spark, data_dir), rows)
