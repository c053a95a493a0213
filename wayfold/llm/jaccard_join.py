"""Exact Jaccard self-join of documents on word shingles, using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

Two similar sets must share one of their rarest few tokens, their *prefix*. Sets with the same prefix and size form a
*group*. Each group is indexed and filtered as a unit, and only candidate group pairs are expanded and verified.

A cluster of near-duplicates would produce a quadratic number of pairs, so pairs are never materialized:

1. Each group is assigned a *leader*, the most representative set containing its most frequent prefix token, and its
   members (*followers*) are verified against that one set. Those that match form the leader's *core* and are
   connected without further comparisons.
2. A leader's core forms one cluster (the `camp` column), and its remaining followers form another. Clusters that
   share a prefix token are split into slices. Each pair of slices (a *tile*) is joined in one task, which returns
   only its connected components.

When links are also counted, a core is limited to sets within half the distance threshold of the leader. Jaccard
distance obeys the triangle inequality, so they all match each other and their link counts follow from the core size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from wayfold.llm.frames import select_texts_with_id, materialize_and_clean_shuffle
from wayfold.llm.jaccard_tiles import TILE_RESULT_SCHEMA, join_tile
from wayfold.llm.packing import Buckets
from wayfold.llm.shingles import build_shingle_sets
from wayfold.operators.graph import connected_components
from wayfold.operators.skew import (
    KeySalter,
    salted_join,
    repartition_by_keys,
    two_sided_salted_join,
)
from wayfold.sources.workspace import drop_materialized

# When sizing slices, each set counts as one, plus one more for every this many tokens.
_TOKENS_PER_SET = 512


def find_similarity_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    count_links: bool = False,
    slice_sets: int = 1024,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id` per document, labelling each connected component by its smallest id.

    A document's set holds its distinct `width`-word shingles with A to Z lowercased, or a single shingle if it has
    fewer words. Two documents are linked if their Jaccard similarity is at least `percent` / 100. Null texts and
    texts without words are never linked. Rows with a null id are dropped, rows with the same id and text count as
    one document, and other columns are ignored. Empty input produces an empty result.

    `count_links` adds `n_links`, the number of other documents each one is linked to. This takes time quadratic in
    the number of a text's non-core near-duplicates, those beyond half the distance threshold from their leader.
    """
    if min(width, slice_sets) < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "width and slice_sets must be at least 1, and percent from 1 to 100"
        )
    texts = select_texts_with_id(docs)
    shingled_docs = build_shingle_sets(
        texts, width, percent, buckets or Buckets.for_words_of(texts)
    )
    candidates = shingled_docs.filter("signature IS NOT NULL")
    distinct_sets = materialize_and_clean_shuffle(
        candidates.groupBy("signature").agg(
            F.min("doc_id").alias("set_id"), count("*").alias("copies")
        )
    )
    sets = materialize_and_clean_shuffle(
        _with_prefix_groups(
            candidates.withColumnRenamed("doc_id", "set_id").join(
                distinct_sets, "set_id"
            ),
            percent,
        )
    )

    postings = _build_prefix_index(sets, percent)
    followers = _assign_clusters(
        sets,
        postings,
        Fraction(100 + percent, 200) if count_links else Fraction(percent, 100),
    )
    tile_results = _join_cluster_pairs(
        followers, _camp_pairs(followers, postings), percent, slice_sets
    )
    edges = (
        followers.filter("in_core")
        .select("set_id", "leader")
        .union(tile_results.select("set_id", "root"))
    )
    components = connected_components(edges.filter("set_id != leader").distinct())

    set_components = distinct_sets.join(
        components.selectExpr("node AS set_id", "group_id"), "set_id", "left"
    )
    output_exprs = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(group_id, set_id, doc_id) AS component_id",
    ]
    if count_links:
        set_components = set_components.join(
            _count_links(followers, tile_results), "set_id", "left"
        )
        output_exprs.append("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links")
    drop_materialized(sets, postings, followers)
    labelled_docs = _join_skewed_lookup(
        candidates.drop("tokens"),
        materialize_and_clean_shuffle(set_components),
        "signature",
    )
    singletons = shingled_docs.filter("signature IS NULL").drop("tokens")
    return labelled_docs.unionByName(singletons, allowMissingColumns=True).selectExpr(
        *output_exprs
    )


def _with_prefix_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Add `prefix` and `group_id`. Shingles omitted from `tokens` are the rarest and take the first prefix positions."""
    min_overlap = f"(size * {percent} + 99) DIV 100"
    prefixed = sets.selectExpr(
        "set_id", "copies", "size", "tokens", "size(tokens) AS shared"
    ).withColumn("prefix", expr(f"slice(tokens, 1, int(shared - {min_overlap} + 1))"))
    return prefixed.withColumn("group_id", xxhash64("size", "prefix"))


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index, `token, group_id, holders, typical`, of prefix tokens that can yield candidate pairs.

    In the smaller of two linked sets, their rarest common token appears early enough that an equally large set could
    still reach the required overlap. Tokens that never appear that early are pruned, which removes most boilerplate.
    """
    groups = sets.groupBy("group_id", "size", "shared", "prefix").agg(
        F.min("set_id").alias("first_member"), count("*").alias("members")
    )
    postings = materialize_and_clean_shuffle(
        groups.selectExpr("*", "posexplode(prefix) AS (place, token)").selectExpr(
            "token",
            "group_id",
            "members",
            f"{100 + percent}L * (shared - place) >= {2 * percent} * size AS early",
            "struct(1 - shared / size AS oddity, first_member) AS holder",
        )
    )
    token_stats = postings.groupBy("token").agg(
        expr("sum(members) AS holders"),
        expr("any(early) AS early"),
        expr("min(holder).first_member AS typical"),
    )
    candidate_tokens = materialize_and_clean_shuffle(
        token_stats.filter("holders > 1 AND early").drop("early")
    )
    index = materialize_and_clean_shuffle(
        _join_skewed_lookup(
            postings.select("token", "group_id"), candidate_tokens, "token"
        )
    )
    drop_materialized(postings, candidate_tokens)
    return index


def _assign_clusters(
    sets: DataFrame, postings: DataFrame, core_similarity: Fraction
) -> DataFrame:
    """Return the sets in indexed groups with their `leader`, `in_core` flag and cluster id (`camp`)."""
    leaders = postings.groupBy("group_id").agg(
        expr("max(struct(holders, -token, typical)).typical AS leader")
    )
    followers = materialize_and_clean_shuffle(
        _join_skewed_lookup(sets, materialize_and_clean_shuffle(leaders), "group_id")
    )
    leader_sets = sets.selectExpr(
        "set_id AS leader", "size AS leader_size", "tokens AS leader_tokens"
    )
    numerator, denominator = core_similarity.as_integer_ratio()
    meets_threshold = f"{denominator + numerator}L * size(array_intersect(tokens, leader_tokens)) >= {numerator} * (size + leader_size)"
    verified = _join_skewed_lookup(followers, leader_sets, "leader").withColumn(
        "in_core", expr(f"set_id = leader OR {meets_threshold}")
    )
    clustered = materialize_and_clean_shuffle(
        verified.selectExpr(
            *followers.columns, "in_core", "xxhash64(leader, in_core) AS camp"
        )
    )
    drop_materialized(followers)
    return clustered


def _camp_pairs(followers: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the cluster pairs (`camp, rival`) that share a prefix token, in both orders.

    Non-core clusters are also paired with themselves, since their members may still match each other.
    """
    group_clusters = materialize_and_clean_shuffle(
        followers.select("group_id", "camp").distinct()
    )
    cluster_tokens = materialize_and_clean_shuffle(
        postings.join(group_clusters, "group_id").select("token", "camp").distinct()
    )
    cross_pairs = salted_join(
        cluster_tokens, cluster_tokens.withColumnRenamed("camp", "rival"), ["token"]
    ).filter("camp != rival")
    non_core = followers.filter("NOT in_core")
    return materialize_and_clean_shuffle(
        cross_pairs.select("camp", "rival")
        .union(non_core.select("camp", "camp"))
        .distinct()
    )


def _join_cluster_pairs(
    followers: DataFrame, pairs: DataFrame, percent: int, slice_sets: int
) -> DataFrame:
    """Run `join_tile` on every pair of slices of the paired clusters and materialize the results."""
    num_slices = expr(
        f"ceil(sum({_TOKENS_PER_SET} + shared) / {_TOKENS_PER_SET * slice_sets}) AS slices"
    )
    slice_counts = materialize_and_clean_shuffle(
        followers.groupBy("camp").agg(num_slices)
    )
    pairs = materialize_and_clean_shuffle(
        pairs.join(slice_counts, "camp").join(
            slice_counts.toDF("rival", "rival_slices"), "rival"
        )
    )
    members = followers.select(
        "camp", "set_id", "group_id", "copies", "size", "shared", "prefix", "tokens"
    )
    replicated = (
        two_sided_salted_join(members, pairs, ["camp"])
        .selectExpr("*", "explode(sequence(0, rival_slices - 1)) AS rival_slice")
        .withColumn(
            "own", expr("struct(camp, pmod(xxhash64(set_id), slices) AS slice)")
        )
        .withColumn("opposite", expr("struct(rival AS camp, rival_slice AS slice)"))
        .selectExpr(
            *members.columns[1:],
            "CAST(sort_array(array(own, opposite)) AS STRING) AS tile",
            "own = opposite AS diagonal",
            "own > opposite AS on_right",
        )
    )
    tiles = repartition_by_keys(replicated, "tile").groupBy("tile")
    return materialize_and_clean_shuffle(
        tiles.applyInArrow(lambda tile: join_tile(percent, tile), TILE_RESULT_SCHEMA)
    )


def _count_links(followers: DataFrame, tile_results: DataFrame) -> DataFrame:
    """Return materialized `set_id, links`, summing the documents in other sets of the same core and the tile matches."""
    cores = followers.filter("in_core").select("set_id", "camp", "copies")
    core_sizes = materialize_and_clean_shuffle(
        cores.groupBy("camp").agg(F.sum("copies").alias("documents"))
    )
    core_links = _join_skewed_lookup(cores, core_sizes, "camp").selectExpr(
        "set_id", "documents - copies AS links"
    )
    all_links = core_links.union(tile_results.select("set_id", "links"))
    return materialize_and_clean_shuffle(
        all_links.groupBy("set_id").agg(F.sum("links").alias("links"))
    )


def _join_skewed_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join a materialized DataFrame to a lookup table with one row per key, salting skewed join keys."""
    return KeySalter(df, [key]).look_up(df, lookup_df)
