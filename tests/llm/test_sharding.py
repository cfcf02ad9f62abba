"""Test weighted shard distribution, rebalancing after topology changes, and slot assignment."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from ledgersieve.llm import queries
from ledgersieve.llm.sharding import (
    Shard,
    assign_shards,
    shard_for_key,
    uniform_tree,
    write_shards,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import group_rows, collect_tuples

KEYS = 40_000


def moves(
    spark, old_tree: list[Shard], new_tree: list[Shard]
) -> dict[tuple[int, int], int]:
    grouped = spark.range(KEYS).groupBy(
        *(shard_for_key(col("id"), tree) for tree in (old_tree, new_tree))
    )
    return {(old, new): count for old, new, count in grouped.count().collect()}


def test_keys_are_distributed_by_weight_regardless_of_shard_order(spark):
    tree = [shard._replace(weight=shard.number) for shard in uniform_tree(7)]
    key_fractions = {
        shards: count / KEYS for shards, count in moves(spark, tree, tree[::-1]).items()
    }
    assert key_fractions == pytest.approx(
        {(n, n): n / 21 for n in range(1, 7)}, abs=0.01
    )


def test_keys_move_only_into_subtrees_that_gained_weight(spark):
    tree = uniform_tree(12)
    transitions = {
        pair for pair in moves(spark, tree, [tree[0]._replace(weight=3), *tree[1:]])
    }
    for old, new in transitions - {(n, n) for n in range(12)}:
        target_subtree_size = next(size for size in (4, 2, 1) if old >= size)
        assert new < target_subtree_size


def test_reweighting_within_a_rack_does_not_affect_other_racks(spark):
    tree = uniform_tree(8)
    reweighted_tree = [
        tree[0]._replace(weight=1.5),
        tree[1]._replace(weight=0.5),
        *tree[2:],
    ]
    assert {
        (old, new) for old, new in moves(spark, tree, reweighted_tree) if old != new
    } == {(1, 0)}


def test_edge_case_rows_get_contiguous_slots_and_round_trip(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((n, "x") for n in range(300))]
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df.withColumn("slot", lit("old")), uniform_tree(3))
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(collect_tuples(written_df, "doc_id", "text")) == Counter(rows)
    for shard_rows in group_rows(
        collect_tuples(written_df, "shard", "slot"), lambda row: row[0]
    ).values():
        assert [slot for _, slot in shard_rows] == list(range(len(shard_rows)))
    assert assign_shards(documents(spark, []), uniform_tree(3)).count() == 0


def test_hot_key_slot_assignment_is_spread_across_partitions(spark, as_if_large):
    docs_df = spark.range(4000).selectExpr("id AS doc_id", "'hot' AS source")
    sharded_df = assign_shards(docs_df, uniform_tree(2), key="source")
    rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.slot for row in rows) == list(range(4000))
    assert max(Counter(row.task for row in rows).values()) < 2000


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "b", -1)], [Shard(0, "a", "b")] * 2]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), tree)


def test_adding_a_shard_moves_documents_only_to_the_new_shard(spark, warehouse):
    rows = queries.shard_assignment(spark, warehouse).collect()
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
