"""Peer groups of symbols that repeatedly co-occur in news articles.

Generating all symbol pairs is quadratic per article, and a market summary can be tagged with
thousands of symbols. Articles are therefore split by symbol count (``width``), with exact results for both kinds:

* Narrow articles have few symbols. Their pairs are enumerated, with bounded fan-out per input row.
* Wide articles are never exploded into symbol pairs. Symbols with the same set of wide articles
  form a ``cohort`` and are equivalent with respect to those articles. Edges between cohorts are
  computed once and weighted by cohort size.
* Cohorts with the same ``min_shared`` widest articles form a ``family``. Its symbols are a clique,
  so their peer count follows from its size and only cohorts from different families are paired.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.functions.columns import all_not_null
from closecall.functions.documents import top_level_strings
from closecall.operators.components import connected_components
from closecall.operators.selection import union_by_name, top_per_key
from closecall.operators.skew import join_summary
from closecall.session import materialize

MIN_SHARED_ARTICLES = 3
MAX_NARROW_SYMBOLS = 32

# Approximate number of families per block in a wide article's self-join. Each block has its own join key.
_BLOCK_SIZE = 512


def news_peer_groups(
    raw_news: DataFrame,
    min_shared: int = MIN_SHARED_ARTICLES,
    max_narrow: int = MAX_NARROW_SYMBOLS,
) -> DataFrame:
    """Return each symbol's direct peer count, and the minimum symbol and size of its connected component.

    Two symbols are peers if they share at least ``min_shared`` distinct article URLs.
    ``max_narrow`` only controls how the work is split; it has no effect on the result.
    """
    url = top_level_strings("raw_payload", "url")["url"]
    mentions = materialize(
        raw_news.where(all_not_null("symbol"))
        .select("symbol", url.alias("url"))
        .distinct()
    )
    symbol_counts = (
        mentions.where(F.col("url") != "")
        .groupBy("url")
        .agg(F.count("*").alias("width"))
    )
    shared = materialize(
        join_summary(mentions, symbol_counts.where(F.col("width") > 1), "url")
    )

    pairs = _count_narrow_pairs(shared.where(F.col("width") <= max_narrow))
    wide_mentions = shared.where(F.col("width") > max_narrow)
    if wide_mentions.isEmpty():
        edges = materialize(
            pairs.where(F.col("shared") >= min_shared).select("symbol", "other")
        )
        peer_counts = _explode_edge_endpoints(edges)
    else:
        edges, peer_counts = _links_with_wide_articles(pairs, wide_mentions, min_shared)

    members = (
        union_by_name([mentions.select("symbol", F.lit(0).alias("peers")), peer_counts])
        .groupBy("symbol")
        .agg(F.sum("peers").alias("n_peers"))
        .join(
            connected_components(edges).withColumnRenamed("node", "symbol"),
            "symbol",
            "left",
        )
        .select(
            "symbol", "n_peers", F.coalesce("component", "symbol").alias("group_symbol")
        )
    )
    sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return join_summary(members, sizes, "group_symbol").select(
        "symbol", "n_peers", "group_symbol", "group_size"
    )


def _count_narrow_pairs(narrow_mentions: DataFrame) -> DataFrame:
    """Count the narrow articles ``shared`` by each pair of symbols, where ``symbol < other``."""
    articles = narrow_mentions.groupBy("url").agg(
        F.collect_list("symbol").alias("symbols")
    )
    pairs = articles.withColumn("symbol", F.explode("symbols")).withColumn(
        "other", F.explode("symbols")
    )
    return (
        pairs.where(F.col("symbol") < F.col("other"))
        .groupBy("symbol", "other")
        .agg(F.count("*").alias("shared"))
    )


def _explode_edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.explode(F.array("symbol", "other")).alias("symbol"), F.lit(1).alias("peers")
    )


def _assign_cohorts(wide_mentions: DataFrame) -> DataFrame:
    """Assign each symbol a ``cohort``, keyed by its minimum symbol, with its ``size`` and count of wide ``articles``."""
    # An order-independent 240-bit hash of the URL set avoids collecting each symbol's URLs.
    digest = F.sha2("url", 256)
    hash_parts = [
        F.bit_xor(F.conv(F.substring(digest, start, 15), 16, 10).cast("long"))
        for start in (1, 16, 31, 46)
    ]
    signatures = wide_mentions.groupBy("symbol").agg(
        F.count("*").alias("articles"), F.struct(*hash_parts).alias("signature")
    )
    cohorts = signatures.groupBy("signature").agg(
        F.min("symbol").alias("cohort"), F.count("*").alias("size")
    )
    return join_summary(signatures, cohorts, "signature").drop("signature")


def _top_articles_by_symbol_count(holdings: DataFrame, limit: int) -> DataFrame:
    return top_per_key(holdings, ["cohort"], [F.desc("width"), F.desc("url")], limit)


def _group_cohorts(holdings: DataFrame, min_shared: int) -> DataFrame:
    """Assign a ``family``, keyed by its minimum cohort, to each cohort with at least ``min_shared`` wide articles."""
    top_urls = (
        _top_articles_by_symbol_count(holdings, min_shared)
        .groupBy("cohort")
        .agg(F.sort_array(F.collect_list("url")).alias("top"))
    )
    top_urls = top_urls.where(F.size("top") == min_shared)
    return join_summary(
        top_urls, top_urls.groupBy("top").agg(F.min("cohort").alias("family")), "top"
    ).drop("top")


def _candidate_cohort_pairs(
    holdings: DataFrame, families: DataFrame, min_shared: int
) -> DataFrame:
    """Return a superset of the cohort pairs from different families that share ``min_shared`` wide articles.

    Uses prefix filtering: a qualifying pair still shares an article after each side drops its
    ``min_shared - 1`` widest articles, which would generate the most pairs.
    """
    prefixes = holdings.join(
        _top_articles_by_symbol_count(holdings, min_shared - 1),
        ["cohort", "url"],
        "left_anti",
    ).join(families, "cohort")
    prefixes = materialize(prefixes.select("url", "family", "cohort"))
    url_families = prefixes.select("url", "family").distinct()
    block_counts = url_families.groupBy("url").agg(
        F.ceil(F.count("*") / _BLOCK_SIZE).alias("blocks")
    )
    url_families = join_summary(url_families, block_counts, "url")
    salted = url_families.select(
        "url", F.pmod(F.xxhash64("family"), "blocks").alias("block"), "family"
    )
    replicated = url_families.select(
        "url",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.col("family").alias("rival"),
    )
    family_pairs = salted.join(replicated, ["url", "block"]).where(
        F.col("family") < F.col("rival")
    )
    with_left_cohort = family_pairs.join(
        prefixes.toDF("url", "family", "symbol"), ["url", "family"]
    )
    return (
        with_left_cohort.join(prefixes.toDF("url", "rival", "other"), ["url", "rival"])
        .select("symbol", "other")
        .distinct()
    )


def _with_wide_overlap(
    pairs: DataFrame, cohorts: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Add the number of wide articles that ``symbol`` and ``other`` have in common as ``overlap``."""

    def build_cohort_lookup(join_key: str) -> DataFrame:
        return cohorts.select(
            F.col("symbol").alias(join_key),
            F.struct("articles", "cohort").alias(f"{join_key}_side"),
        )

    # Expand the cohort with fewer articles, then semi join against the other cohort's articles.
    has_both_cohorts = all_not_null("symbol_side", "other_side")
    ordered_pairs = (
        pairs.join(build_cohort_lookup("symbol"), "symbol", "left")
        .join(build_cohort_lookup("other"), "other", "left")
        .select(
            *pairs.columns,
            F.when(
                has_both_cohorts, F.least("symbol_side", "other_side")["cohort"]
            ).alias("fewer"),
            F.when(
                has_both_cohorts, F.greatest("symbol_side", "other_side")["cohort"]
            ).alias("more"),
        )
    )
    ordered_pairs = materialize(ordered_pairs)
    overlaps = (
        ordered_pairs.select("fewer", "more")
        .distinct()
        .join(holdings.select(F.col("cohort").alias("fewer"), "url"), "fewer")
        .join(
            holdings.select(F.col("cohort").alias("more"), "url"),
            ["more", "url"],
            "left_semi",
        )
        .groupBy("fewer", "more")
        .agg(F.count("*").alias("overlap"))
    )
    return (
        ordered_pairs.join(overlaps, ["fewer", "more"], "left")
        .fillna(0, "overlap")
        .drop("fewer", "more")
    )


def _links_with_wide_articles(
    pairs: DataFrame, wide_mentions: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return enough edges to connect all peers, and partial ``peers`` counts to be summed per symbol."""
    cohorts = materialize(_assign_cohorts(wide_mentions))
    representatives = cohorts.where(F.col("symbol") == F.col("cohort"))
    cohort_articles = materialize(
        wide_mentions.join(representatives, "symbol").select("cohort", "url", "width")
    )
    families = materialize(_group_cohorts(cohort_articles, min_shared))

    # Narrow pairs have a ``shared`` count; it is null for candidate cohort pairs, keyed by their representatives.
    candidates = union_by_name(
        [pairs, _candidate_cohort_pairs(cohort_articles, families, min_shared)]
    )
    overlaps = materialize(_with_wide_overlap(candidates, cohorts, cohort_articles))
    wide_meets_min = F.col("overlap") >= min_shared
    cohort_edges = overlaps.where(~all_not_null("shared") & wide_meets_min).select(
        "symbol", "other"
    )
    total_meets_min = F.col("shared") + F.col("overlap") >= min_shared
    symbol_edges = overlaps.where(~wide_meets_min & total_meets_min).select(
        "symbol", "other"
    )

    cliques = cohorts.select("symbol", "cohort").join(families, "cohort")
    cliques = join_summary(
        cliques, cliques.groupBy("family").agg(F.count("*").alias("size")), "family"
    )
    neighbours = union_by_name(
        [cohort_edges.toDF("cohort", "symbol"), cohort_edges.toDF("symbol", "cohort")]
    )
    neighbour_sizes = neighbours.join(
        representatives.select("symbol", "size"), "symbol"
    )
    cross_family_counts = neighbour_sizes.groupBy("cohort").agg(
        F.sum("size").alias("reach")
    )
    wide_peer_counts = cliques.join(cross_family_counts, "cohort", "left").select(
        "symbol", (F.col("size") - 1 + F.coalesce("reach", F.lit(0))).alias("peers")
    )
    edges = union_by_name(
        [
            symbol_edges,
            cohort_edges,
            cliques.select("symbol", F.col("family").alias("other")),
        ]
    )
    return edges, union_by_name(
        [_explode_edge_endpoints(symbol_edges), wide_peer_counts]
    )
