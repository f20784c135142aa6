"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Based on Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (VLDB 2012). Similar sets share
a shingle in their prefixes (their rarest shingles). Sets with the same size and prefix form one
group. Pairs of groups are filtered; only those that pass are expanded and their members verified.

Groups that share a prefix shingle are assigned to the same block (the ``place`` column). Related
shingles share a block, so a set is usually shuffled once. Large blocks are split into tiles of
bounded size. Candidate pairs are generated within a tile and never materialized as rows.

Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width
yields one shingle. Null or blank texts have no shingles and never match; neither do rows with a
null id. Shingles are compared by 64-bit hashes. Only ``doc_id`` and ``text`` are read.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.arrays import (
    from_binary,
    label_components,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from trialhouse.llm.frames import (
    lookup_join,
    materialize_with_shuffle_cleanup,
    filter_shared_keys,
    get_shuffle_partitions,
)
from trialhouse.llm.shingle_sets import (
    min_overlap,
    build_ordered_shingle_sets,
    text_digest,
)
from trialhouse.operators.components import connected_components
from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.operators.stacking import union_all
from trialhouse.sources.scratch import materialize, release

# Fixed overhead added to each set's shingle count, so the number of sets per tile is bounded too.
_LOAD_PER_SET = 1_000
_MATRIX_CELLS = 1 << 22
_ROOTS_SCHEMA = "place long, id long, root long, stray boolean"


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    slice_load: int = 1_000_000,
) -> DataFrame:
    """Group near-duplicate documents into connected components of the similarity graph.

    A large block's hub (its representative set) is replicated to every slice. Sets connected to the
    hub need no cross-slice comparison, so a large cluster of near duplicates takes linear work. The
    remaining sets, flagged ``stray``, are compared with every slice.

    Args:
        docs: ``doc_id`` and ``text``. Rows with the same id are all returned, in one component.
        threshold: Minimum Jaccard similarity for two documents to match.
        width: Number of words per shingle.
        slice_load: Approximate number of shingles per slice. Does not affect the result.

    Returns:
        Per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the component's minimum id.
    """
    min_similarity = _as_fraction(threshold)
    members, shingle_sets = _build_members_and_sets(docs, width, min_similarity)
    unsliced = _assign_blocks(shingle_sets)
    assignments = _with_slice_count(unsliced, "slices", slice_load)

    def find_roots(tiles: DataFrame) -> DataFrame:
        return materialize(
            _apply_per_tile(
                tiles,
                lambda tile: _find_tile_components(tile, min_similarity),
                _ROOTS_SCHEMA,
            )
        )

    slice_ids = F.when(F.col("is_hub"), _all_slice_ids("slices")).otherwise(
        F.array(_hash_slice_id("slices"))
    )
    sliced = _with_shingles(assignments, shingle_sets).withColumn(
        "slice", F.explode(slice_ids)
    )
    roots = [find_roots(sliced.withColumn("guest_slice", F.lit(0)))]
    unresolved = roots[0].filter("stray").select("place", "id")
    if not unresolved.isEmpty():
        probe_side = adaptive_skew_join(
            assignments, unresolved, ["place", "id"], "left_semi"
        )
        roots.append(
            find_roots(
                _replicate_across_slices(
                    probe_side, assignments, shingle_sets, slice_load
                )
            )
        )

    edges = union_all(roots).select(
        F.col("id").alias("src"), F.col("root").alias("dst")
    )
    components = connected_components(edges).select(
        F.col("node").alias("id"), "component"
    )
    release(unsliced, *roots)
    clusters = shingle_sets.filter(F.col("size") > 0).select("digest", "id", "size")
    clusters = adaptive_skew_join(clusters, components, ["id"], "left")
    component = F.when(F.isnotnull("doc_id"), F.coalesce("component", "id", "doc_id"))
    return adaptive_skew_join(members, clusters, ["digest"], "left").select(
        "doc_id",
        F.coalesce("size", F.lit(0)).alias("n_shingles"),
        component.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    Ties on id go to the text that sorts first. Rows with a null id are always kept.
    """
    clusters = group_near_duplicates(docs, threshold, width).filter(
        F.isnotnull("doc_id")
    )
    is_canonical = F.min("component_id") == F.col("doc_id")
    id_stats = clusters.groupBy("doc_id").agg(
        is_canonical.alias("leads"), F.count("*").alias("rows")
    )
    affected_ids = materialize(id_stats.filter(~F.col("leads") | (F.col("rows") > 1)))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = lookup_join(
        rows, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    tied_ids = affected_ids.filter("leads").select("doc_id")
    if not tied_ids.isEmpty():
        first_row = F.min_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
        tied_rows = lookup_join(rows, tied_ids, ["doc_id"], "left_semi")
        deduplicated = deduplicated.unionByName(
            tied_rows.groupBy("doc_id").agg(first_row)
        )
    return deduplicated.select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    slice_load: int = 1_000_000,
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_id`` < ``other_id`` and ``similarity``.

    Identical texts are represented by their minimum id. The number of pairs is quadratic in cluster
    size; ``group_near_duplicates``, which takes the same arguments, avoids that cost.
    """
    min_similarity = _as_fraction(threshold)
    _, shingle_sets = _build_members_and_sets(docs, width, min_similarity)
    assignments = _with_slice_count(_assign_blocks(shingle_sets), "slices", slice_load)

    def find_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids, (left, right, similarities) = tile["id"].to_numpy(), _find_tile_pairs(
            tile, min_similarity
        )
        return pa.table(
            {"doc_id": ids[left], "other_id": ids[right], "similarity": similarities}
        )

    tiles = _replicate_across_slices(assignments, assignments, shingle_sets, slice_load)
    pairs = _apply_per_tile(
        tiles, find_pairs, "doc_id long, other_id long, similarity double"
    )
    return pairs.filter(F.col("doc_id") < F.col("other_id")).distinct()


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_members_and_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc_id`` to text ``digest`` mapping and each digest's ordered shingle set."""
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    text = F.coalesce("text", F.lit(""))
    members = materialize(
        docs.select(
            "doc_id",
            text_digest(text).alias("digest"),
            F.octet_length(text).alias("bytes"),
        )
    )
    total_bytes = members.select(F.sum(F.col("bytes") + width)).first()[0] or 0
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), text.alias("text"))
    return members.drop("bytes"), build_ordered_shingle_sets(
        texts, total_bytes, width, threshold
    )


def _assign_blocks(shingle_sets: DataFrame) -> DataFrame:
    """Assign shingle sets to blocks (``place``) and materialize the result.

    Each prefix shingle maps to one block, which receives every set with that shingle in its prefix;
    this alone makes the join exact. A group's ``home`` is the minimum hub of its shingles, and a
    shingle's block is the minimum ``home`` of its groups, which co-locates a cluster's shingles.
    """
    shingle_sets = shingle_sets.filter(
        (F.col("commonness") > 0) & F.isnotnull("id")
    ).withColumns(
        {
            "group": F.xxhash64("size", "prefix"),
            "load": F.col("size") + _LOAD_PER_SET,
        }
    )
    # The set whose prefix is most common has the fewest edits, and so makes the best hub.
    rarity = -F.round(F.log2(F.max("commonness")) * 512).cast("long")
    groups = materialize(
        shingle_sets.groupBy("group", "size", "prefix").agg(
            (F.shiftleft(rarity, 48) + F.shiftrightunsigned("group", 16)).alias("rank"),
            F.count("*").alias("holders"),
            F.min("id").alias("first_id"),
        )
    )
    postings = materialize(
        filter_shared_keys(
            groups.select("group", "rank", "holders", F.explode("prefix").alias("key"))
        )
    )
    group_hubs = postings.groupBy("group").agg(F.min("hub").alias("home"))
    postings_with_group_hub = adaptive_skew_join(postings, group_hubs, ["group"])
    key_blocks = postings_with_group_hub.groupBy("key").agg(
        F.min("home").alias("place")
    )
    group_blocks = (
        adaptive_skew_join(postings, key_blocks, ["key"])
        .select("group", "place")
        .distinct()
    )
    group_blocks = adaptive_skew_join(
        group_blocks, groups.select("group", "rank", "first_id"), ["group"]
    )
    is_hub = (F.col("rank") == F.col("place")) & (F.col("id") == F.col("first_id"))
    assignments = materialize_with_shuffle_cleanup(
        adaptive_skew_join(
            shingle_sets.select("group", "digest", "id", "load"),
            group_blocks,
            ["group"],
        ).select("place", "digest", "id", "load", is_hub.alias("is_hub"))
    )
    release(groups, postings)
    return assignments


def _with_slice_count(
    assignments: DataFrame, output_col: str, slice_load: int
) -> DataFrame:
    num_slices = F.least(F.ceil(F.sum("load") / slice_load), F.count("*"))
    return adaptive_skew_join(
        assignments,
        assignments.groupBy("place").agg(num_slices.alias(output_col)),
        ["place"],
    )


def _with_shingles(assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    candidates = shingle_sets.filter(F.col("commonness") > 0).select(
        "digest", "size", "shingles"
    )
    return adaptive_skew_join(assignments, candidates, ["digest"])


def _hash_slice_id(slice_count_col: str) -> Column:
    return F.pmod(F.xxhash64("digest"), F.col(slice_count_col))


def _all_slice_ids(slice_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(slice_count_col) - 1)


def _replicate_across_slices(
    probe_side: DataFrame,
    assignments: DataFrame,
    shingle_sets: DataFrame,
    slice_load: int,
) -> DataFrame:
    """Build tiles that pair each probe-side set (``is_guest``) with every set in its block."""
    probe_side = _with_slice_count(probe_side, "guest_slices", slice_load)
    build_side = adaptive_skew_join(
        assignments, probe_side.select("place", "guest_slices").distinct(), ["place"]
    )
    is_probe = F.col("is_guest")
    combined = probe_side.withColumn("is_guest", F.lit(True)).unionByName(
        build_side.withColumn("is_guest", F.lit(False))
    )

    def explode_slice_ids(slice_count_col: str, replicate: Column) -> Column:
        return F.explode(
            F.when(replicate, _all_slice_ids(slice_count_col)).otherwise(
                F.array(_hash_slice_id(slice_count_col))
            )
        )

    return (
        _with_shingles(combined, shingle_sets)
        .withColumn("slice", explode_slice_ids("slices", is_probe))
        .withColumn("guest_slice", explode_slice_ids("guest_slices", ~is_probe))
    )


def _apply_per_tile(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    tile_keys = ["place", "slice", "guest_slice"]
    rows = rows.select(*tile_keys, "slices", "is_hub", "id", "size", "shingles")
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    return (
        rows.repartition(get_shuffle_partitions(rows), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(func, schema)
    )


def _find_tile_components(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Map each set in a tile to its component's root, which is the hub if it is reachable."""
    tile = tile.sort_by([("is_hub", "descending"), ("id", "ascending")])
    left, right, _ = _find_tile_pairs(tile, threshold)
    root = label_components(len(tile), left, right)
    reaches_hub = (root == 0) & tile["is_hub"][0].as_py()
    return pa.table(
        {
            "place": tile["place"],
            "id": tile["id"],
            "root": tile["id"].take(root),
            "stray": ~reaches_hub & (tile["slices"][0].as_py() > 1),
        }
    )


def _find_tile_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices (left < right) and similarities of a tile's similar pairs."""
    shingles, counts = from_binary(tile["shingles"], np.int64)
    sizes = tile["size"].to_numpy()
    starts = counts_to_offsets(counts)[:-1]
    suffix_sizes = min_overlap(sizes, threshold) - 1
    prefix_sizes = counts - suffix_sizes

    def count_overlaps(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _intersection_sizes(
            shingles[concat_ranges(starts[rows], lengths[rows])], lengths[rows]
        )

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    first_row_by_group: dict[tuple, int] = {}
    leader_by_row = [
        first_row_by_group.setdefault(
            (size, shingles[start : start + length].tobytes()), row
        )
        for row, (size, start, length) in enumerate(zip(sizes, starts, prefix_sizes))
    ]
    leaders, group_ids = np.unique(leader_by_row, return_inverse=True)

    # Upper bound: a shared shingle is either in both prefixes or after the prefix that ends first.
    max_overlaps = count_overlaps(leaders, prefix_sizes) + np.maximum.outer(
        suffix_sizes[leaders], suffix_sizes[leaders]
    )
    np.minimum(
        max_overlaps, np.minimum.outer(sizes[leaders], sizes[leaders]), out=max_overlaps
    )
    group_candidates = meets_threshold(
        max_overlaps, np.add.outer(sizes[leaders], sizes[leaders])
    )

    candidates = np.triu(group_candidates[np.ix_(group_ids, group_ids)], 1)
    has_candidate = candidates.any(0) | candidates.any(1)
    left, right = np.nonzero(candidates)
    overlaps = count_overlaps(np.flatnonzero(has_candidate), counts)[
        candidates[np.ix_(has_candidate, has_candidate)]
    ]
    size_sums = sizes[left] + sizes[right]
    is_match = meets_threshold(overlaps, size_sums)
    return (
        left[is_match],
        right[is_match],
        (overlaps / (size_sums - overlaps))[is_match],
    )


def _intersection_sizes(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    num_sets = len(counts)
    _, value_ids, frequencies = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[value_ids] > 1
    rows = parent_indices(counts)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[value_ids[is_shared]]
    overlaps = np.zeros((num_sets, num_sets), np.int64)
    num_shared = np.count_nonzero(frequencies > 1)
    chunk_size = _MATRIX_CELLS // max(num_sets, 1) + 1
    for start in range(0, num_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (num_sets, min(chunk_size, num_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, counts)
    return overlaps
