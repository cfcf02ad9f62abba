"""Scalability tests for skew handling, column pruning, filter pushdown and shared scratch storage."""

import random
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, spark_partition_id

from ledgersieve import Feed
from ledgersieve.models import unusual_files
from ledgersieve.operators import files, history, skew
from ledgersieve.queries import duplicates, removal
from ledgersieve.storage import (
    Location,
    materialize,
    new_scratch_path,
    temporary_folder,
    write_new,
)
from tests.support import LARGE_DATA_SETTINGS, create_df, settings, collect_tuples

ROWS = 30_000


@pytest.fixture
def sixteen_tasks(spark):
    overrides = {"spark.sql.shuffle.partitions": "16", skew.SLICE_ROWS_SETTING: "100"}
    with settings(spark, LARGE_DATA_SETTINGS | overrides):
        yield


@pytest.fixture
def skewed(spark, sixteen_tasks) -> DataFrame:
    """Return a DataFrame with one hot key in a third of its rows and null keys in another third."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(ROWS).selectExpr("id", key_expr)


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_aggregates_distribute_hot_keys_and_stay_exact(skewed):
    result_df = skew.with_key_aggregates(skewed, "key", {"size": count("*")}, ["id"])
    assert largest_task_share(result_df) < 0.1
    assert dict(result_df.groupBy("size").count().collect()) == {
        1: ROWS / 3,
        ROWS / 3: ROWS * 2 / 3,
    }


def test_skew_aware_join_distributes_hot_keys_and_matches_left_join(spark, skewed):
    lookup_df = spark.range(0, ROWS, 2).selectExpr("id AS key", "-id AS found")
    joined_df = skew.skew_aware_left_join(skewed, lookup_df, "key", ["id"])
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert largest_task_share(joined_df) < 0.15
    expected_df = skewed.join(lookup_df, "key", "left").select(joined_df.columns)
    assert joined_df.toArrow().sort_by("id").equals(expected_df.toArrow().sort_by("id"))


def test_blockwise_lag_colocates_only_block_boundary_rows(skewed):
    block_lag_df = skew.lag_within_block(
        skewed, [expr("id div 100")], ["id"], col("id")
    )
    global_lag_df = skew.lag_within_block(block_lag_df, [], ["id"], col("id"))
    assert largest_task_share(global_lag_df) < 0.1
    assert global_lag_df.filter(col(skew.PREVIOUS) == col("id") - 1).count() == ROWS - 1


def test_key_present_in_every_file_does_not_skew_partitions(
    spark, sixteen_tasks, monkeypatch
):
    shares = []

    def spy_key_aggregates(*args) -> DataFrame:
        result_df = skew.with_key_aggregates(*args)
        shares.append(largest_task_share(result_df))
        return result_df

    for module in (files, unusual_files):
        monkeypatch.setattr(module, "with_key_aggregates", spy_key_aggregates)
    df = spark.range(4000).selectExpr(
        "id % 2 * id AS key",
        "'EUR' AS currency",
        "string(id div 2) AS filename",
        "'' source_date",
    )
    files.find_similar_files(df, "key")
    unusual_files._duplicate_measures(df, Feed("key"))
    unusual_files._distribution_measures(df, ["currency"])
    assert len(shares) == 3 and max(shares) < 0.1


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_version_history_distributes_highly_compressible_hot_key(
    spark, broadcast_limit
):
    df = spark.range(ROWS).selectExpr(
        "0 key",
        "id div 3 % 2 amount",
        "id line",
        "'a' filename",
        "'2024-01-01' source_date",
    )
    overrides = {
        skew.SLICE_ROWS_SETTING: "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with settings(spark, overrides):
        versions_df = history.version_history(
            materialize(df, "sends"), Feed("key", line="line")
        )
        assert largest_task_share(versions_df) < 0.2
        actual = collect_tuples(versions_df, "version_no", "line", "sends")
    assert actual == [(i + 1, 3 * i, 3) for i in range(ROWS // 3)]


def test_file_similarity_is_estimated_from_signatures_with_many_overlaps(spark):
    rng = random.Random(0)
    key_sets = {
        f"{n:02}": set(rng.sample(range(4000), 3900 - 30 * n)) for n in range(40)
    }
    df = create_df(
        spark,
        "filename string, key int",
        [(n, k) for n in key_sets for k in key_sets[n]],
    )
    scores = {
        row[:2]: row.similarity for row in files.find_similar_files(df, "key").collect()
    }
    for a, b in combinations(key_sets, 2):
        jaccard = len(key_sets[a] & key_sets[b]) / len(key_sets[a] | key_sets[b])
        assert abs(scores[a, b] - jaccard) < 0.1 if (a, b) in scores else jaccard < 0.8


def test_deduplication_shuffles_one_row_per_key_per_task(spark, warehouse):
    plan = get_executed_plan(removal.latest_entries(spark, warehouse))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


@pytest.mark.parametrize(
    "query", [duplicates.duplicates_per_date, duplicates.duplicate_timeline]
)
def test_count_queries_prune_payload_columns(spark, warehouse, query):
    plan = get_executed_plan(query(spark, warehouse))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<entry_id:bigint,filename:string>" in plan
    assert "PushedFilters: [IsNotNull(entry_id)]" in plan


def test_cluster_requires_shared_scratch_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "work")
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x"}, sparkContext=context
    )
    assert new_scratch_path(session, "work").startswith("hdfs:///x/")
    assert new_scratch_path(session, "work") != new_scratch_path(session, "work")


def test_temporary_folder_is_removed_only_after_success(spark):
    with temporary_folder(spark, "work") as completed_path:
        write_new(spark.range(1), completed_path)
    with pytest.raises(KeyboardInterrupt), temporary_folder(
        spark, "work"
    ) as interrupted_path:
        write_new(spark.range(1), interrupted_path)
        raise KeyboardInterrupt
    assert not Location(spark, completed_path).exists()
    assert Location(spark, interrupted_path).exists()
