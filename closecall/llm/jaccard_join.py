"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Documents with identical shingle sets are deduplicated to one representative.
2. Similar sets are partitioned by MinHash into groups of bounded size, and each group stores the
   union of its members' tokens. These unions are the rows of the matrix.
3. Prefix filtering finds candidate group pairs: two linked sets always share one of their rarest
   tokens, so only the columns for those tokens are joined.
4. A query's overlap with a group's union is an upper bound on its overlap with any member. Exact
   intersections are computed only for queries whose bound meets the threshold.

Each task emits a spanning forest and link counts rather than the individual links. A large cluster
of near duplicates spans many groups, so these are first compared with a hub group in a star
topology. When only components are needed, sets connected by that pass are not compared again. When
counting links, this shortcut applies only to sets within half the maximum distance of their
cluster's centre: Jaccard distance is a metric, so they form a clique whose size determines their
link counts. All remaining pairs are distributed across tasks.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.llm.corpus import sanitize_text
from closecall.llm.frames import (
    filter_by_keys,
    unused_column_name,
    materialize,
    with_lookup,
)
from closecall.llm.shingles import HASH_BITS, profile_texts, shared_tokens
from closecall.operators.components import connected_components
from closecall.operators.selection import union_by_name
from closecall.operators.skew import join_summary

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# Target number of tokens per group, and the minimum each set counts toward that target.
GROUP_TOKENS, LEAST_SET_TOKENS = 65_536, 256
# Number of union columns per matrix multiplication when computing intersection sizes.
COLUMNS_PER_PRODUCT = 8_192
# Run the star pass first when more than this many groups share a rare token.
STAR_FROM = 64


class TokenSets(NamedTuple):
    """A group's members in columnar form. ``rows`` maps each entry of ``tokens`` to its member index."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    rows: np.ndarray
    tokens: np.ndarray


def _to_token_sets(members: pa.ListScalar) -> TokenSets:
    ids, sizes, copies, tokens = members.values.flatten()
    rows = np.arange(len(ids)).repeat(tokens.value_lengths())
    return TokenSets(
        ids.to_numpy(),
        sizes.to_numpy(),
        copies.to_numpy(),
        rows,
        tokens.flatten().to_numpy(),
    )


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix = np.zeros(shape, np.float32)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix


def _compute_link_matrix(
    queries: TokenSets, members: TokenSets, union: np.ndarray, percent: int
) -> np.ndarray:
    """Return a boolean query-by-member link matrix. ``union`` holds the members' sorted, distinct tokens."""
    columns = np.searchsorted(union, queries.tokens) % len(union)
    in_union = union[columns] == queries.tokens
    overlap = np.bincount(queries.rows[in_union], minlength=len(queries.ids))
    is_candidate = 100 * overlap >= percent * (
        queries.sizes + np.maximum(members.sizes.min() - overlap, 0)
    )
    linked = np.zeros((len(queries.ids), len(members.ids)), bool)
    if not is_candidate.any():
        return linked

    token_mask = in_union & is_candidate[queries.rows]
    rows = (np.cumsum(is_candidate) - 1)[queries.rows[token_mask]]
    columns = columns[token_mask]
    member_columns = np.searchsorted(union, members.tokens)
    n_common = np.zeros((is_candidate.sum(), len(members.ids)), np.int64)
    for start in range(0, len(union), COLUMNS_PER_PRODUCT):
        width = min(COLUMNS_PER_PRODUCT, len(union) - start)
        left = _build_incidence_matrix(rows, columns - start, (len(n_common), width))
        n_common += (
            left
            @ _build_incidence_matrix(
                members.rows, member_columns - start, (len(members.ids), width)
            ).T
        ).astype(np.int64)
    linked[is_candidate] = 100 * n_common >= percent * (
        queries.sizes[is_candidate, None] + members.sizes - n_common
    )
    return linked


def _min_connected_ids(
    linked: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum reachable id for each row and column of a link matrix, using label propagation."""
    while True:
        right = np.minimum(right, np.where(linked, left[:, None], right).min(axis=0))
        next_left = np.minimum(left, np.where(linked, right, left[:, None]).min(axis=1))
        if np.array_equal(next_left, left):
            return left, right
        left = next_left


def _compare_group_members(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each linked document's local ``root`` and number of ``links`` for every group comparison."""
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for query_group, group, union in zip(
            batch["queries"], batch["members"], batch["union"]
        ):
            members = _to_token_sets(group)
            queries = _to_token_sets(query_group) if query_group.is_valid else members
            linked = _compute_link_matrix(
                queries, members, union.values.to_numpy(), percent
            )
            if queries is members:
                np.fill_diagonal(linked, True)
                roots, _ = _min_connected_ids(linked, members.ids, members.ids)
                results.append(
                    [members.ids, roots, linked @ members.copies - members.copies]
                )
            elif linked.any():
                query_roots, member_roots = _min_connected_ids(
                    linked, queries.ids, members.ids
                )
                results.append([queries.ids, query_roots, linked @ members.copies])
                results.append([members.ids, member_roots, queries.copies @ linked])
        table = np.hstack(results)
        yield pa.record_batch(
            [column[table[2] > 0] for column in table],
            names=["doc_id", "root", "links"],
        )


def _min_overlap(size: Column, percent: int) -> Column:
    """Return the minimum number of shingles a set must share with another to meet the threshold."""
    return F.floor((size * percent + 99) / 100).cast("int")


def _select_candidate_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Materialize the sets with enough shared tokens for a link, adding ``key`` and ``load`` for grouping."""
    min_overlap = _min_overlap(F.col("n_shingles"), percent)
    # Edits introduce rare tokens, so a MinHash of the more frequent ones groups near duplicates better.
    frequent_hashes = F.transform(
        F.slice("tokens", -min_overlap, min_overlap),
        lambda token: token.bitwiseAND(2**HASH_BITS - 1),
    )
    sets = sets.where(F.size("tokens") >= min_overlap).withColumns(
        {
            "key": F.array_min(frequent_hashes),
            "load": F.greatest(F.size("tokens"), F.lit(LEAST_SET_TOKENS)),
        }
    )
    return materialize(sets, "sets")


def _token_group_matrix(
    sets: DataFrame, percent: int, group_tokens: int, *carried: str
) -> DataFrame:
    """Materialize one row per ``group`` with its ``members``, their token ``union`` and their ``rarest`` tokens."""
    part_counts = sets.groupBy("key").agg(
        F.ceil(F.sum("load") / group_tokens).alias("parts")
    )
    with_parts = with_lookup(
        sets,
        F.col("key"),
        materialize(part_counts.where(F.col("parts") > 1), "crowded"),
        "crowded",
    )
    group = F.xxhash64(
        "key", F.pmod(F.xxhash64("doc_id"), F.col("crowded.parts")), *carried
    ).alias("group")
    member = F.struct("doc_id", "n_shingles", "copies", "tokens")
    groups = with_parts.groupBy(group, *carried).agg(
        F.collect_list(member).alias("members")
    )

    def get_prefix(entry: Column) -> Column:
        return F.slice(
            entry["tokens"],
            1,
            F.size(entry["tokens"]) - _min_overlap(entry["n_shingles"], percent) + 1,
        )

    unions = {
        "union": F.col("members.tokens"),
        "rarest": F.transform("members", lambda entry: get_prefix(entry)),
    }
    unions = {
        name: F.sort_array(F.array_distinct(F.flatten(tokens)))
        for name, tokens in unions.items()
    }
    return materialize(groups.withColumns(unions), "token-groups", long_rows=True)


def _find_candidate_pairs(matrix: DataFrame) -> DataFrame:
    """Return the (``visitor``, ``group``) pairs that share one of their rarest tokens."""
    postings = matrix.select("group", F.explode("rarest").alias("token"))
    return (
        postings.withColumnRenamed("group", "visitor")
        .join(postings, "token")
        .where(F.col("visitor") < F.col("group"))
    )


def _find_unconnected_pairs(matrix: DataFrame) -> DataFrame:
    """Find pairs as in ``_find_candidate_pairs``, without ever generating those within a known ``component``."""
    side = F.struct(
        F.col("component").isNull().alias("alone"),
        F.coalesce("component", "group").alias("name"),
    )
    postings = matrix.select(
        F.explode("rarest").alias("token"), side.alias("side"), "group"
    )
    sides = postings.drop("group").distinct()
    side_pairs = sides.join(sides.toDF("token", "rival"), "token").where(
        F.col("rival") < F.col("side")
    )
    return side_pairs.join(
        postings.toDF("token", "rival", "visitor"), ["token", "rival"]
    ).join(postings, ["token", "side"])


def _build_star_pairs(matrix: DataFrame) -> DataFrame:
    """For each rare token shared by many groups, pair the lowest group id with every other as its ``visitor``."""
    postings = matrix.select(
        F.col("group").alias("visitor"), F.explode("rarest").alias("token")
    )
    hubs = postings.groupBy("token").agg(
        F.min("visitor").alias("group"), F.count("*").alias("groups")
    )
    hubs = materialize(hubs.where(F.col("groups") > STAR_FROM), "hubs")
    return postings.join(hubs, "token").where(F.col("visitor") != F.col("group"))


def _prefilter_by_keys(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``. Filtering before a join avoids shuffling unneeded tokens."""
    return filter_by_keys(rows, [F.col(key)], keys_df, keep=True)


def _visit(
    matrix: DataFrame, pairs: DataFrame, unsettled: DataFrame, percent: int
) -> DataFrame:
    """Run ``_compare_group_members`` across ``pairs`` and within ``unsettled`` groups, and materialize the result."""
    pairs = materialize(pairs.select("visitor", "group").distinct(), "group-pairs")
    query_groups, target_groups = (
        _prefilter_by_keys(matrix, "group", pairs.select(name))
        for name in ("visitor", "group")
    )
    query_groups = query_groups.select(
        F.col("group").alias("visitor"), F.col("members").alias("queries")
    )
    inter_group = (
        pairs.join(query_groups, "visitor")
        .join(target_groups, "group")
        .select("queries", "members", "union")
    )
    intra_group = unsettled.where(F.size("members") > 1).select("members", "union")
    compare = partial(_compare_group_members, percent=percent)
    return materialize(
        union_by_name([inter_group, intra_group]).mapInArrow(
            compare, "doc_id bigint, root bigint, links bigint"
        ),
        "links",
    )


def _find_large_components(found: DataFrame, group_tokens: int) -> DataFrame:
    """Return ``doc_id``, ``component`` and ``crowd_size`` for sets in components large enough to fill a group."""
    components = connected_components(found.select("doc_id", "root")).withColumnRenamed(
        "node", "doc_id"
    )
    sizes = components.groupBy("component").agg(F.count("*").alias("crowd_size"))
    large_components = sizes.where(
        F.col("crowd_size") * LEAST_SET_TOKENS >= group_tokens
    )
    return materialize(
        join_summary(components, large_components, "component"), "crowds"
    )


def _find_cliques(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Return ``doc_id``, ``component`` and the in-clique ``links`` count for sets near their cluster's centre.

    A centre holds the tokens found in over half of the cluster's sets, so it is under twice their mean size.
    """
    members = sets.join(clusters, "doc_id")
    tokens = members.select(
        "component", "crowd_size", F.explode("tokens").alias("token")
    )
    majority_tokens = (
        tokens.groupBy(tokens.columns)
        .count()
        .where(2 * F.col("count") > F.col("crowd_size"))
    )
    centres = materialize(
        majority_tokens.groupBy("component").agg(
            F.collect_list("token").alias("centre")
        ),
        "centres",
        long_rows=True,
    )
    n_common = F.size(F.array_intersect("tokens", "centre")).cast("long")
    size_sum = F.col("n_shingles") + F.size("centre")
    # The similarity, n_common / (size_sum - n_common), must be at least halfway from the threshold to 1.
    cliques = members.join(centres, "component").where(
        (300 + percent) * n_common >= (100 + percent) * size_sum
    )
    cliques = materialize(cliques.select("doc_id", "component", "copies"), "cliques")
    totals = cliques.groupBy("component").agg(F.sum("copies").alias("documents"))
    links = (F.col("documents") - F.col("copies")).alias("links")
    return join_summary(cliques, totals, "component").select(
        "doc_id", "component", links
    )


def _find_links(
    sets: DataFrame, percent: int, group_tokens: int, count_links: bool
) -> DataFrame:
    """Return ``_compare_group_members`` rows connecting all linked sets. With ``count_links``, each link counts once."""
    matrix = _token_group_matrix(sets, percent, group_tokens)
    if (star_pairs := _build_star_pairs(matrix)).isEmpty():
        return _visit(matrix, _find_candidate_pairs(matrix), matrix, percent)

    links = _visit(matrix, star_pairs, matrix, percent)
    clusters = _find_large_components(links, group_tokens)
    # Rebuild only the groups that contain part of a large cluster, using keys that no other group has.
    memberships = materialize(
        matrix.select("group", F.explode("members.doc_id").alias("doc_id")), "places"
    )
    affected_groups = materialize(
        memberships.join(clusters, "doc_id", "left_semi").select("group").distinct(),
        "dissolved",
    )
    unchanged_groups = filter_by_keys(
        matrix, [F.col("group")], affected_groups, keep=False
    )
    sets = _prefilter_by_keys(
        sets, "doc_id", memberships.join(affected_groups, "group").select("doc_id")
    )
    if count_links:
        clusters = _find_cliques(sets, clusters, percent)
        links = clusters.withColumnRenamed("component", "root")
    regrouped = sets.join(clusters.select("doc_id", "component"), "doc_id", "left")
    regrouped = regrouped.withColumn(
        "key", F.coalesce("component", F.bitwise_not("key"))
    )
    matrix = union_by_name(
        [
            unchanged_groups,
            _token_group_matrix(regrouped, percent, group_tokens, "component"),
        ]
    )
    unresolved_groups = matrix.where(F.col("component").isNull())
    return links.unionByName(
        _visit(matrix, _find_unconnected_pairs(matrix), unresolved_groups, percent)
    )


def _group_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Materialize one row per ``doc_id`` with its shingle set's representative (``leader``) and ``copies`` count."""
    version = F.min(F.struct("text_hash", "fingerprint", "n_shingles")).alias("version")
    documents = profiles.groupBy("doc_id").agg(version).select("doc_id", "version.*")
    # Give each empty set a unique key so that it is never treated as a duplicate.
    dedup_key = F.when(F.col("n_shingles") > 0, F.col("fingerprint")).otherwise(
        F.unhex(F.hex("doc_id"))
    )
    documents = documents.withColumn("fingerprint", dedup_key)
    duplicate_groups = documents.groupBy("fingerprint").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("copies")
    )
    return materialize(
        join_summary(documents, duplicate_groups, "fingerprint").drop("fingerprint"),
        "copies",
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    group_tokens: int = GROUP_TOKENS,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (minimum reachable id) and ``n_links``.

    Two documents are linked if their shingle sets, after ASCII lowercasing, have a Jaccard similarity
    of at least ``min_percent``. Shingles are compared by 56-bit hash. A text shorter than one shingle
    counts as a single shingle. A null text or one with no words has no shingles and no links.

    Rows with the same id are deduplicated to the text with the lowest hash. Rows with a null id are
    excluded, and other columns are ignored. ``group_tokens`` affects only performance.

    Large clusters of highly similar documents take linear work. Disabling ``count_links`` omits
    ``n_links`` and makes the work linear for less similar near duplicates too.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must lie above 0 and up to 100 percent"
        )
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        sanitize_text("text").alias("text"),
    )
    profiles = profile_texts(texts, shingle_words)
    documents = _group_exact_duplicates(profiles)
    representatives = documents.where(F.col("doc_id") == F.col("leader"))
    join_keys = ["doc_id", "text_hash"]
    duplicates = profiles.select(join_keys).join(
        representatives.select(join_keys), join_keys, "left_anti"
    )
    distinct_texts = filter_by_keys(
        texts, [F.col(name) for name in join_keys], duplicates, keep=False
    )

    sizes = representatives.select("doc_id", "n_shingles", "copies")
    sets = shared_tokens(distinct_texts, profiles, shingle_words, sizes)
    links = _find_links(
        _select_candidate_sets(sets, min_percent),
        min_percent,
        group_tokens,
        count_links,
    )

    components = connected_components(links.select("doc_id", "root")).withColumnRenamed(
        "node", "leader"
    )
    link_counts = links.groupBy(F.col("doc_id").alias("leader")).agg(
        F.sum("links").alias("links")
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    return join_summary(
        documents, link_counts.join(components, "leader", "left"), "leader", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "leader").alias("component_id"),
        *[n_links] * count_links,
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each component of ``jaccard_components``.

    Documents with no words and rows with a null id have no links, so they are all kept.
    """
    doc_id = F.col("doc_id")
    components = jaccard_components(docs, count_links=False, **options)
    near_duplicate_ids = components.where(doc_id != F.col("component_id")).select(
        "doc_id"
    )
    deduplicated = filter_by_keys(docs, [doc_id], near_duplicate_ids, keep=False)
    repeated_ids = (
        docs.where(doc_id.isNotNull())
        .groupBy("doc_id")
        .count()
        .where(F.col("count") > 1)
        .select("doc_id")
    )
    if repeated_ids.isEmpty():
        return deduplicated
    row_col = unused_column_name(docs, "row")
    versions = filter_by_keys(deduplicated, [doc_id], repeated_ids, keep=True).groupBy(
        "doc_id"
    )
    canonical_rows = versions.agg(
        F.min_by(F.struct("*"), F.xxhash64("text")).alias(row_col)
    ).select(f"{row_col}.*")
    return filter_by_keys(deduplicated, [doc_id], repeated_ids, keep=False).unionAll(
        canonical_rows
    )
