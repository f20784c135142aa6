"""Near-duplicate vector detection with p-stable LSH (Datar, Immorlica, Indyk, Mirrokni, 2004).

Unit vectors with high cosine similarity are close in Euclidean distance, so their shifted and
quantised Gaussian projections tend to match. Each hash table combines several projections into a
bucket key, and multiple tables make false negatives unlikely. Vectors that share a bucket are then
verified by exact cosine similarity.

Only bucket keys are shuffled for every table. Buckets with the same hub are assigned to one block
(the ``place`` column), so each vector is shuffled only a few times, and large blocks are split into
tiles. Each pair is attributed to the first table in which it collides, so it is counted once
without being materialized as a row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.arrays import label_components, combine_chunks
from trialhouse.llm.frames import (
    materialize_with_shuffle_cleanup,
    filter_shared_keys,
    get_shuffle_partitions,
)
from trialhouse.operators.components import connected_components
from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.sources.scratch import materialize, release

# Quantisation step size. For unit vectors, this roughly minimises the number of tables.
_BUCKET_WIDTH = 2.0
# Maximum expected collisions with unrelated vectors, per vector across all tables.
_RANDOM_COLLISIONS = 4
# Group several hubs per block so tiles are large enough to amortise the UDF call overhead.
_HUBS_PER_BLOCK = 16
_VECTOR_BATCH_SIZE = 1_024


@dataclass
class StableHashing:
    """An LSH family of ``tables`` hash functions with ``projections`` quantised projections each."""

    projections: int
    tables: int
    seed: int = 0
    _draws: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def tuned(
        cls, n_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> "StableHashing":
        """Return the smallest family with ``recall`` at ``threshold`` and few random collisions."""
        p_near = _collision_probability(threshold)
        p_random = _collision_probability(0.0)
        for projections in count(1):
            tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections)))
            if tables * n_vectors * p_random**projections <= _RANDOM_COLLISIONS:
                return cls(projections, tables, seed)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector in each hash table."""
        dimensions = unit_vectors.shape[1]
        total_projections = self.tables * self.projections
        if dimensions not in self._draws:
            rng = np.random.default_rng([self.seed, dimensions])
            self._draws[dimensions] = (
                rng.standard_normal((dimensions, total_projections)) / _BUCKET_WIDTH,
                rng.random(total_projections),
                rng.integers(1 << 62, size=total_projections) * 2 + 1,
            )
        directions, offsets, multipliers = self._draws[dimensions]
        hashes = (
            np.floor(unit_vectors @ directions + offsets).astype(np.int64) * multipliers
        )
        return hashes.reshape(len(unit_vectors), self.tables, self.projections).sum(
            axis=2
        )


def group_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    slice_rows: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Link similar vectors with the same label, and flag one to keep per connected component.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite element,
    or has a null label or id. Vectors of different dimensions never link. Identical vectors always
    link and are hashed only once. A duplicate row counts as an additional vector.

    Args:
        vectors: Rows with ``vec_id``, ``embedding`` and ``label``. No other column is read.
        threshold: Minimum cosine similarity for a link, computed in double precision.
        recall: Probability of finding a pair exactly at the threshold; it is higher for closer
            pairs. This and the largest label's size determine the projection and table counts.
        slice_rows: Approximate number of vectors on each side of a tile. Does not affect results.
        seed: Random seed for the projections.

    Returns:
        One row per input row, with ``vec_id``; ``n_links``, the number of other vectors linked
        directly; ``component_id``, the minimum id in its connected component; and ``kept``, true
        if the vector has that id.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    hash_cols = ["content", "content_check"]
    hashed = _with_content_hashes(vectors)
    distinct_vectors = materialize(
        hashed.filter("usable")
        .groupBy(*hash_cols, "label", "embedding")
        .agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "dimensions": F.size("embedding")}
        )
    )
    label_counts = distinct_vectors.groupBy("label").count()
    total, max_label_count = label_counts.select(F.sum("count"), F.max("count")).first()
    lsh = StableHashing.tuned(max_label_count or 1, threshold, recall, seed)
    assignments = _assign_blocks(
        distinct_vectors, lsh, math.ceil((total or 1) / _HUBS_PER_BLOCK)
    )
    matches = materialize(
        _compare_candidates(assignments, distinct_vectors, lsh, threshold, slice_rows)
    )
    release(assignments)

    edges = matches.select(F.col("id").alias("src"), F.col("root").alias("dst"))
    components = connected_components(edges).select(
        F.col("node").alias("id"), "component"
    )
    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = distinct_vectors.select(*hash_cols, "node", "id", "copies")
    nodes = adaptive_skew_join(nodes, match_counts, ["node"], "left")
    nodes = adaptive_skew_join(nodes, components, ["id"], "left")
    n_links = F.coalesce("partners", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    component = F.coalesce("component", "id", "vec_id")
    return adaptive_skew_join(
        hashed.select("vec_id", *hash_cols), nodes, hash_cols, "left"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _collision_probability(cosine: float) -> float:
    """Return the per-projection collision probability of two unit vectors with this cosine."""
    ratio = _BUCKET_WIDTH / math.sqrt(2 - 2 * cosine)
    boundary_correction = (
        math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    )
    return math.erf(ratio / math.sqrt(2)) - boundary_correction


def _with_content_hashes(vectors: DataFrame) -> DataFrame:
    """Add a ``usable`` flag and a 128-bit content hash that identifies exact duplicates."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = F.isnotnull("vec_id") & F.isnotnull("label") & is_finite
    is_valid = F.coalesce(
        is_valid & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    label = F.col("label").cast("string")
    flagged = vectors.select("vec_id", label, "embedding", is_valid.alias("usable"))
    key_cols = ("usable", "label", "embedding")
    return flagged.withColumns(
        {
            "content": F.xxhash64(*key_cols),
            "content_check": F.xxhash64(F.lit(-1), *key_cols),
        }
    )


def _unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        combine_chunks(embeddings)
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_blocks(
    distinct_vectors: DataFrame, lsh: StableHashing, n_blocks: int
) -> DataFrame:
    """Materialize one row per ``node`` and block (``place``), with the ``tables`` assigning it."""

    def compute_bucket_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["dimensions"].to_numpy()
            for dim_batch in (
                batch.filter(dimensions == dim) for dim in np.unique(dimensions)
            ):
                for offset in range(0, len(dim_batch), _VECTOR_BATCH_SIZE):
                    rows = dim_batch.slice(offset, _VECTOR_BATCH_SIZE)
                    node = np.repeat(rows["node"].to_numpy(), lsh.tables)
                    table = np.tile(np.arange(lsh.tables, dtype=np.int32), len(rows))
                    keys = lsh.keys(_unit_vectors(rows["embedding"]))
                    keys = (keys + rows["scope"].to_numpy()[:, None]).ravel() + table
                    yield pa.record_batch({"node": node, "table": table, "key": keys})

    scope = F.xxhash64("label", "dimensions").alias("scope")
    bucket_keys = (
        distinct_vectors.select("node", "dimensions", "embedding", scope)
        .mapInArrow(compute_bucket_keys, "node long, table int, key long")
        .withColumns({"rank": F.xxhash64("node"), "holders": F.lit(1)})
    )
    return materialize_with_shuffle_cleanup(
        filter_shared_keys(bucket_keys)
        .groupBy("node", F.pmod("hub", F.lit(n_blocks)).alias("place"))
        .agg(F.collect_list("table").alias("tables"))
    )


def _compare_candidates(
    assignments: DataFrame,
    distinct_vectors: DataFrame,
    lsh: StableHashing,
    threshold: float,
    slice_rows: int,
) -> DataFrame:
    """Return ``id``, match count (``partners``) and ``root`` id per tile and linked ``node``."""
    slice_counts = assignments.groupBy("place").agg(
        F.ceil(F.count("*") / slice_rows).alias("slices")
    )
    payload = distinct_vectors.select(
        "node", "id", "copies", "label", "dimensions", "embedding"
    )
    tile_cols = ["place", "dimensions", "low", "high"]
    return (
        adaptive_skew_join(
            adaptive_skew_join(assignments, slice_counts, ["place"]), payload, ["node"]
        )
        .withColumn("slice", F.pmod(F.hash("node"), F.col("slices")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .drop("slices", "other")
        .repartition(get_shuffle_partitions(assignments), *tile_cols)
        .groupBy(*tile_cols)
        .applyInArrow(
            lambda tile: _compare_tile(tile, lsh, threshold),
            "node long, id long, partners long, root long",
        )
    )


def _compare_tile(tile: pa.Table, lsh: StableHashing, threshold: float) -> pa.Table:
    tile = tile.sort_by("id")
    unit_vectors = _unit_vectors(tile["embedding"])
    slices = tile["slice"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(slices == low)
    right = np.flatnonzero(slices == high)
    tables = combine_chunks(tile["tables"])
    assignment_mask = np.zeros((lsh.tables, len(tile)), bool)
    assignment_mask[
        tables.flatten().to_numpy(), tables.value_parent_indices().to_numpy()
    ] = True

    labels = combine_chunks(tile["label"]).dictionary_encode().indices.to_numpy()
    remaining_pairs = np.equal.outer(labels[left], labels[right])
    if low == high:
        remaining_pairs = np.triu(remaining_pairs, 1)
    candidates = np.zeros_like(remaining_pairs)
    for keys, is_assigned in zip(lsh.keys(unit_vectors).T, assignment_mask):
        collisions = np.equal.outer(keys[left], keys[right]) & remaining_pairs
        candidates |= collisions & is_assigned[left, None]
        remaining_pairs ^= collisions

    rows, cols = np.nonzero(
        candidates & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
    )
    left = left[rows]
    right = right[cols]
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    np.add.at(match_counts, left, copies[right])
    np.add.at(match_counts, right, copies[left])
    root = tile["id"].take(label_components(len(tile), left, right))
    result = {
        "node": tile["node"],
        "id": tile["id"],
        "partners": match_counts,
        "root": root,
    }
    return pa.table(result).filter(match_counts > 0)
