"""Tests for jump consistent hashing, slot assignment and sharded output."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, settings, collect_tuples
from trialhouse.llm import sharding


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, num_shards):
    actual = sharding.jump_hash(np.array(keys, np.int64), num_shards)
    assert actual.tolist() == [reference_jump_hash(key, num_shards) for key in keys]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_rows(spark):
    df = spark.range(45_000).toDF("doc_id")
    sizes = collect_tuples(
        sharding.assign_shards(df, 8).groupBy("shard").count(), "count"
    )
    assert [size for (size,) in sizes] == pytest.approx([45_000 / 8] * 8, rel=0.05)
    moved_counts = Counter(
        collect_tuples(sharding.find_rows_to_move(df, 8, 9), "shard")
    )
    assert list(moved_counts) == [(8,)] and moved_counts.total() == pytest.approx(
        5_000, rel=0.05
    )


def test_slots_are_contiguous_and_ordered_by_key_across_partitions(spark):
    keys = [None, None, *[7] * 100, *range(-50, 150)]
    rows = [
        (key, EDGE_CASE_TEXTS[index % len(EDGE_CASE_TEXTS)])
        for index, key in enumerate(keys)
    ]
    docs_df = documents(spark, rows, "shard", "slot", "key", "row", "range", "serial")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = sharding.assign_slots(sharding.assign_shards(docs_df, 3))
    expected, next_slot = [], Counter()
    for key in [None, None, *sorted(keys[2:])]:
        shard = reference_jump_hash(key or 0, 3)
        expected.append((key, shard, next_slot[shard], "extra"))
        next_slot[shard] += 1
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    assert_same_rows(
        collect_tuples(result_df, "doc_id", "shard", "slot", "serial"), expected
    )


def test_write_shards_preserves_rows_and_colocates_equal_keys(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id % 20}") for doc_id in range(100)]
    sharding.write_shards(
        documents(spark, rows), str(tmp_path / "shards"), 4, key="text"
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(collect_tuples(written_df, "doc_id", "text"), rows)
    assert len(set(collect_tuples(written_df, "text", "shard"))) == 20
