"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only Spark expressions.

Each source is assigned a target size. Its documents are repeated once for every full epoch that fits
in the target, and the remainder is filled by a fixed-size sample:

1. A document's inclusion probability is proportional to its priority, scaled so that the expected
   sample size equals the remainder. Documents whose probability reaches 1 are always included.
2. The other documents are ranked by the odds of a uniform draw divided by their inclusion odds.
3. They are selected in rank order until the sample reaches its size, in the same units as the targets.

To avoid sorting a whole source, its n documents are assigned to about sqrt(n) rank buckets and their
sizes are summed per bucket. Only the bucket containing the cutoff is processed at document level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closecall.functions.columns import ColumnOrName, as_column
from closecall.llm.corpus import word_count
from closecall.llm.frames import unused_column_name, materialize, with_lookup

RANDOM_DRAW_RANGE = 2**52


def _allocate_targets(
    sources: DataFrame,
    weights: Sequence[float] | Column,
    total_share: float,
    max_copies: int,
) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common level, capped at its capacity."""
    if not isinstance(weights, Column):
        position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        weights = F.lit([float(weight) for weight in weights])[position % len(weights)]
    weight = F.col("weight")
    capacity = F.col("source_size") * max_copies
    weighted = sources.withColumn(
        "weight", F.greatest(weights.cast("double"), F.lit(0.0))
    )

    # Estimate the level assuming only the preceding sources are capped. The true level is the maximum estimate.
    running_window = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_size = F.sum("source_size").over(full_window) * float(total_share) - (
        F.sum(capacity).over(running_window) - capacity
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    estimates = weighted.withColumn(
        "level", F.try_divide(remaining_size, remaining_weight)
    )
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return estimates.withColumn(
        "target", F.least(capacity.cast("double"), weight * level)
    ).drop("level", "weight")


def _source_epochs(source: Column) -> Column:
    """Return the fractional number of epochs a source needs to reach its target."""
    return F.coalesce(F.try_divide(source["target"], source["source_size"]), F.lit(0.0))


def _inclusion_probability(doc: Column, source: Column) -> Column:
    relative_priority = F.try_divide(
        doc["priority"] * source["source_size"], source["mass"]
    )
    return F.least(
        F.coalesce(_source_epochs(source) % 1 * relative_priority, F.lit(0.0)),
        F.lit(1.0),
    )


def _guaranteed_copies(doc: Column, source: Column) -> Column:
    return F.floor(_source_epochs(source)) + F.floor(
        _inclusion_probability(doc, source)
    )


def _sampling_rank(doc: Column, source: Column) -> Column:
    """Return q / (1 + q), where q is the ratio of random odds to inclusion odds, or null if inclusion is certain."""
    probability = _inclusion_probability(doc, source)
    draw = doc["draw"]
    return F.when(
        probability < 1,
        draw
        * (1 - probability)
        / (draw * (1 - probability) + (1 - draw) * probability),
    )


def _find_sample_cutoffs(docs_with_stats: DataFrame) -> DataFrame:
    """Return the ``first`` sort key in each sampled source's cutoff bucket and the ``last`` one selected from it."""
    doc = F.col("doc")
    source = F.col("of")
    size = F.col("size")
    rank = _sampling_rank(doc, source)
    ranked = docs_with_stats.select(
        doc["source"].alias("source"),
        doc["size"].alias("size"),
        source["target"].alias("target"),
        (_guaranteed_copies(doc, source) * doc["size"]).alias("certain"),
        F.struct(rank.alias("rank"), doc["draw"].alias("draw")).alias("place"),
        F.floor(rank * F.ceil(F.sqrt(source["n_documents"]))).alias("span"),
    )
    buckets = ranked.groupBy("source", "span").agg(
        F.sum("size").alias("size"),
        F.sum("certain").alias("certain"),
        F.max("target").alias("target"),
    )
    by_source = Window.partitionBy("source")
    preceding_size = (
        F.sum(size).over(by_source.orderBy(F.asc_nulls_last("span"))) - size
    )
    buckets = buckets.withColumn(
        "open", F.col("target") - F.sum("certain").over(by_source) - preceding_size
    )
    sampled_buckets = buckets.where(F.col("span").isNotNull() & (F.col("open") > 0))
    cutoff_buckets = materialize(
        sampled_buckets.groupBy("source").agg(
            F.max("span").alias("span"), F.min("open").alias("open")
        ),
        "spans",
    )

    cutoff_docs = with_lookup(ranked, F.col("source"), cutoff_buckets, "final").where(
        F.col("span") == F.col("final.span")
    )
    sizes_by_key = cutoff_docs.groupBy("source", "place").agg(
        F.sum(size).alias("size"), F.max("final.open").alias("open")
    )
    # Include a document only if it brings the sample closer to its target size.
    reduces_error = F.sum(size).over(by_source.orderBy("place")) - size / 2 < F.col(
        "open"
    )
    return (
        sizes_by_key.withColumn("nearer", reduces_error)
        .groupBy("source")
        .agg(
            F.min("place").alias("first"),
            F.max(F.when(F.col("nearer"), F.col("place"))).alias("last"),
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | Column,
    total_share: float = 1.0,
    max_copies: int = 2,
    size: ColumnOrName | None = None,
    priority: ColumnOrName | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``inclusion`` and the number of ``copies`` in the mix to ``docs``.

    A budget of ``total_share`` times the total size is split across sources by weight. Each target is
    capped at ``max_copies`` times its source's size, and the excess is redistributed. ``weights`` is
    an expression over ``source``, or a list cycled over the sources in code point order, nulls last.
    ``size`` defaults to the word count of ``text``, and ``priority`` defaults to the size.

    Each source's sampled size is within half a document of its target and is deterministic for given
    rows and seed. A null source is treated as a separate source. Null or negative sizes and
    priorities count as 0, as does the size of a null text. Rows with the same ``doc_id`` (including
    null), size and priority share a random draw and are included or excluded together. Existing
    output columns are overwritten, and empty input produces empty output.
    """
    size_col, doc_col, stats_col, cutoff_col = (
        unused_column_name(docs, stem) for stem in ("size", "doc", "of", "end")
    )
    raw_size = word_count("text") if size is None else as_column(size).cast("long")
    doc_struct = F.struct(
        "source",
        F.col(size_col).alias("size"),
        F.greatest(
            as_column(size_col if priority is None else priority).cast("double"),
            F.lit(0.0),
        ).alias("priority"),
        (
            (
                F.pmod(
                    F.xxhash64(F.lit(seed), "doc_id", size_col),
                    F.lit(RANDOM_DRAW_RANGE),
                )
                + 0.5
            )
            / RANDOM_DRAW_RANGE
        ).alias("draw"),
    )
    rows = docs.withColumn(size_col, F.greatest(raw_size, F.lit(0))).withColumn(
        doc_col, doc_struct
    )

    doc_metadata = materialize(rows.select(F.col(doc_col).alias("doc")), "sizes")
    sources = doc_metadata.groupBy(F.col("doc.source").alias("source")).agg(
        F.count("*").alias("n_documents"),
        F.sum("doc.size").alias("source_size"),
        # Sum as decimals for determinism, since floating-point sums depend on row order.
        F.sum((F.col("doc.size") * F.col("doc.priority")).cast("decimal(38, 9)"))
        .cast("double")
        .alias("mass"),
    )
    sources = materialize(
        _allocate_targets(sources, weights, total_share, max_copies), "sources"
    )
    cutoffs = materialize(
        _find_sample_cutoffs(
            with_lookup(doc_metadata, F.col("doc.source"), sources, "of")
        ),
        "sample-ends",
    )

    rows = with_lookup(
        with_lookup(rows, F.col("source"), sources, stats_col),
        F.col("source"),
        cutoffs,
        cutoff_col,
    )
    doc, source = F.col(doc_col), F.col(stats_col)
    rank = _sampling_rank(doc, source)
    sort_key = F.struct(rank.alias("rank"), doc["draw"].alias("draw"))
    is_sampled = rank.isNotNull() & (
        (sort_key < F.col(cutoff_col)["first"])
        | (sort_key <= F.col(cutoff_col)["last"])
    )
    output_columns = {
        "size": F.col(size_col),
        "source_size": source["source_size"],
        "target": source["target"],
        "inclusion": _inclusion_probability(doc, source),
        "copies": (
            _guaranteed_copies(doc, source) + F.when(is_sampled, 1).otherwise(0)
        ).cast("int"),
    }
    return rows.withColumns(output_columns).drop(
        size_col, doc_col, stats_col, cutoff_col
    )


def mix_documents(
    docs: DataFrame, weights: Sequence[float] | Column, **options
) -> DataFrame:
    """Return each row of ``docs`` unchanged, once per copy that ``plan_mix`` assigns with the same options."""
    row_col = unused_column_name(docs, "row")
    plan = plan_mix(docs.withColumn(row_col, F.struct("*")), weights, **options)
    return plan.select(F.inline(F.array_repeat(row_col, "copies")))
