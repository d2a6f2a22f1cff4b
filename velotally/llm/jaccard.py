"""Exact, size-aware Jaccard similarity self-join of documents.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018),
applied to the rarest shingles of each set. Small sets use their two-shingle subsets as blocking
keys, and large sets use single shingles. The size boundary between small and large is chosen to
minimize the estimated cost; it never changes the result.

Posting lists are never expanded into all pairs. The smallest set in each list is its leader, and
the other members are compared with it. Only members still disconnected from their leader are then
compared with the rest, in tiles of bounded size, by counting overlaps over the tile's posting
lists. Identical sets are deduplicated first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.llm.batches import named, unique_column_name
from velotally.llm.components import connected_components, contract_to_stars
from velotally.llm.ragged import Ragged
from velotally.llm.shingles import (
    Similarity,
    distinct_sets,
    find_candidate_sets,
    summarize_documents,
)
from velotally.llm.steps import hint_shuffle_hash, skew_safe_join, row_key, stored_steps
from velotally.storage import materialize

# The number of subsets is quadratic in the set size, so cap small sets regardless of estimated cost.
MAX_SMALL_SET_SIZE = 128
# Each side of a tile has about this many sets or shingles, whichever is reached first.
TILE_SETS, TILE_SHINGLES = 64, 1 << 20

_ENTRIES_SCANNED_PER_ROW_SHUFFLED = 256
_POSTING_LIST_BATCH_SIZE = 1 << 14


def _prefix_length(similarity: Similarity) -> Column:
    """Return the prefix filter length: any similar set shares one of this many rarest shingles."""
    return (F.size("shingles") - similarity.least_overlap(F.col("size")) + 1).cast(
        "int"
    )


def choose_size_boundary(sets: DataFrame, similarity: Similarity) -> int:
    """Return the maximum small-set size that minimizes the estimated cost in shuffled rows."""
    prefix_len = _prefix_length(similarity)
    n_entries = F.aggregate(
        F.slice("frequencies", 1, prefix_len), F.lit(0.0), lambda a, b: a + b
    )
    large_cost = prefix_len + n_entries / _ENTRIES_SCANNED_PER_ROW_SHUFFLED
    small_cost = prefix_len * (prefix_len + 1) / 2
    by_size = sets.where(F.col("size") <= MAX_SMALL_SET_SIZE).groupBy("size")
    extra_cost = np.zeros(MAX_SMALL_SET_SIZE + 1)
    for size, cost in by_size.agg(F.sum(small_cost - large_cost)).collect():
        extra_cost[size] = cost
    return int(extra_cost.cumsum().argmin())


def _posting_list_memberships(
    sets: DataFrame, similarity: Similarity, boundary: int | None
) -> DataFrame:
    """Pair each ``set_id`` with the ``leader`` of each of its posting lists, excluding itself."""
    if boundary is None:
        boundary = choose_size_boundary(sets, similarity)
    size = F.col("size")
    prefix_len = _prefix_length(similarity)

    def hash_pairs(shingle: Column, index: Column) -> Column:
        return F.transform(
            F.slice("shingles", 1, index), lambda rarer: F.xxhash64(rarer, shingle)
        )

    pair_keys = F.flatten(
        F.transform(F.slice("shingles", 1, prefix_len + 1), hash_pairs)
    )
    # A small set also needs single-shingle keys if it could match a large set, or on one shingle.
    needs_single_keys = (size >= similarity.least_overlap(boundary + 1)) | (
        similarity.least_overlap(size) == 1
    )
    single_keys = F.slice("shingles", 1, prefix_len)
    keys = F.array(
        F.when(size <= boundary, pair_keys), F.when(needs_single_keys, single_keys)
    )
    postings = sets.select(
        "set_id", F.explode(F.flatten(F.array_compact(keys))).alias("list")
    )
    leaders = postings.groupBy("list").agg(F.min("set_id").alias("leader"))
    members = skew_safe_join(postings, hint_shuffle_hash(leaders), "list").where(
        "set_id <> leader"
    )
    return members.select("set_id", "leader").distinct()


def _links_to_leaders(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    leaders = sets.select("set_id", "size", "shingles").toDF(
        "leader", "its_size", "its_shingles"
    )
    overlap = F.size(F.array_intersect("shingles", "its_shingles")).cast("long")
    return (
        skew_safe_join(skew_safe_join(members, sets, "set_id"), leaders, "leader")
        .where(similarity.links(overlap, F.col("size"), F.col("its_size")))
        .selectExpr("leader AS one", "set_id AS other")
    )


def count_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of intersection sizes for every pair of left and right sets."""
    shared = pd.Index(left.values).intersection(right.values)
    sides = [
        (len(side), side.owners(), shared.get_indexer(side.values))
        for side in (left, right)
    ]
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _POSTING_LIST_BATCH_SIZE):
        n_lists = min(_POSTING_LIST_BATCH_SIZE, len(shared) - start)
        matrices = []
        for n_sets, rows, columns in sides:
            in_batch = (columns >= start) & (columns < start + n_lists)
            matrices.append(np.zeros((n_sets, n_lists), np.float32))
            matrices[-1][rows[in_batch], columns[in_batch] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def _assign_tiles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Tile each leader's members so that every pair shares a tile, unless both are ``settled``."""

    def count_slices(condition: Column) -> Column:
        weight = F.greatest(F.col("size"), F.lit(TILE_SHINGLES // TILE_SETS))
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / TILE_SHINGLES)

    settled = F.col("settled")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    groups = (
        skew_safe_join(members, sets.select("set_id", "size"), "set_id")
        .groupBy("leader")
        .agg(
            count_slices(~settled).alias("n_open"),
            count_slices(settled).alias("n_settled"),
            F.count("*").alias("n_members"),
        )
        .where("n_open > 0 AND n_members > 1")
    )
    id_hash = F.xxhash64("set_id")
    slice_id = F.when(settled, n_open + F.pmod(id_hash, n_settled)).otherwise(
        F.pmod(id_hash, n_open)
    )
    partner_slices = F.sequence(
        F.lit(0), n_open + F.when(settled, 0).otherwise(n_settled) - 1
    )
    member_sets = skew_safe_join(
        skew_safe_join(members, groups, "leader"), sets, "set_id"
    )
    return (
        member_sets.withColumn("slice", slice_id)
        .withColumn("partner", F.explode(partner_slices))
        .select(
            "leader",
            F.least("slice", "partner").alias("left_slice"),
            F.greatest("slice", "partner").alias("right_slice"),
            *("slice", "set_id", "size", "shingles"),
        )
    )


def _links_among_members(
    members: DataFrame, sets: DataFrame, similarity: Similarity, every_link: bool
) -> DataFrame:
    """Return all links within tiles if ``every_link``, else enough edges to keep connectivity."""

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        sides = (
            tile.filter(tile["slice"].to_numpy() == side.as_py()) for side in key[1:]
        )
        left, right = (side.to_struct_array().combine_chunks() for side in sides)
        counts = count_overlaps(
            *(Ragged.of_lists(side.field("shingles")) for side in (left, right))
        )
        sizes = left.field("size").to_numpy()[:, None], right.field("size").to_numpy()
        rows, columns = np.nonzero(similarity.links(counts, *sizes))
        edges = (
            left.field("set_id").to_numpy()[rows],
            right.field("set_id").to_numpy()[columns],
        )
        return pa.table(
            list(edges if every_link else contract_to_stars(*edges)),
            names=["one", "other"],
        )

    tiles = _assign_tiles(members, sets).groupBy("leader", "left_slice", "right_slice")
    return tiles.applyInArrow(compare_tile, "one long, other long")


def _compute_components(
    docs: DataFrame, similarity: Similarity, boundary: int | None
) -> DataFrame:
    """Label each document ``row`` with its set ``size`` and its class's and component's first row."""
    with stored_steps(docs.sparkSession, "jaccard") as store:
        summaries = store(summarize_documents(docs, similarity))
        classes = distinct_sets(summaries)
        sets = find_candidate_sets(docs, classes, similarity, store)
        members = store(_posting_list_memberships(sets, similarity, boundary))
        roots = connected_components(
            store(_links_to_leaders(members, sets, similarity)), store
        )

        for key in ("set_id", "leader"):
            members = skew_safe_join(
                members, roots.toDF(key, f"{key}_root"), key, "left"
            )
        same_component = F.coalesce("set_id_root", "set_id") == F.coalesce(
            "leader_root", "leader"
        )
        members = store(
            members.select("set_id", "leader", same_component.alias("settled"))
        )
        member_links = store(
            _links_among_members(members, sets, similarity, every_link=False)
        )
        roots = connected_components(member_links.union(roots), store).toDF(
            "set_id", "root"
        )

        classes = classes.select("fingerprint", "set_id", "first").join(
            roots, "set_id", "left"
        )
        classes = classes.withColumn("root", F.coalesce("root", "set_id"))
        components = classes.groupBy("root").agg(
            F.min("first")["row"].alias("component")
        )
        labelled = skew_safe_join(
            summaries,
            skew_safe_join(classes, components, "root"),
            "fingerprint",
            "left",
        )
        return materialize(
            labelled.select(
                "row",
                "size",
                F.coalesce("first.row", "row").alias("class"),
                F.coalesce("component", "row").alias("component"),
            )
        )


def jaccard_components(
    docs: DataFrame, similarity: Similarity = Similarity(), boundary: int | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id``.

    ``component_id`` is the smallest id in the document's connected component, and ``class_id`` is
    the smallest id with an identical shingle set. Null ids sort last. A document whose text is null
    or has no words forms its own class and component. ``boundary`` overrides the maximum size of a
    small set.

    Returns one row per input row, including duplicates and rows with a null id; empty input gives
    an empty result. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _compute_components(docs, similarity, boundary).selectExpr(
        "row.doc_id",
        "size AS n_shingles",
        "component.doc_id AS component_id",
        "class.doc_id AS class_id",
    )


def jaccard_links(
    docs: DataFrame, similarity: Similarity = Similarity(), boundary: int | None = None
) -> DataFrame:
    """Return each pair of similar but distinct sets once, as ``class_id`` and ``other_class_id``.

    Class ids match those of ``jaccard_components``, with the smaller id first. Unlike the
    components, this result is quadratic in the size of a near-duplicate cluster.
    """
    with stored_steps(docs.sparkSession, "jaccard") as store:
        classes = distinct_sets(store(summarize_documents(docs, similarity)))
        sets = find_candidate_sets(docs, classes, similarity, store)
        members = store(_posting_list_memberships(sets, similarity, boundary))
        members = members.withColumn("settled", F.lit(False))
        links = _links_to_leaders(members, sets, similarity).union(
            _links_among_members(members, sets, similarity, every_link=True).where(
                "one <> other"
            )
        )
        for key in ("one", "other"):
            links = skew_safe_join(
                links, classes.select("set_id", "first").toDF(key, f"{key}_first"), key
            )
        endpoints = F.least("one_first", "other_first"), F.greatest(
            "one_first", "other_first"
        )
        pairs = links.select(*endpoints).toDF("low", "high").distinct()
        return materialize(
            pairs.selectExpr(
                "low.row.doc_id AS class_id", "high.row.doc_id AS other_class_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns.

    Ties are broken by a hash of the text. Rows with the same id and text count as one document and
    are deduplicated to an arbitrary row, even if the text has no words.
    """
    key = unique_column_name(docs, "row")
    canonical = (
        _compute_components(docs, similarity, None)
        .where("row = component")
        .select("row")
        .distinct()
    )
    deduplicated = (
        docs.withColumn(key, row_key())
        .dropDuplicates([key])
        .join(canonical.toDF(key), key)
    )
    return deduplicated.select(*map(named, docs.columns))
