"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by hashing the key with the child's name and scaling by its
weight. The highest score is selected, as in CRUSH (Weil et al., 2006), so shards receive keys in
proportion to their weight. Scores are independent of siblings, so reweighting moves keys only into
or out of the subtrees whose weight changed. Keys that move into a region are distributed over all
its shards. Adding a shard in a new region moves keys only to that shard.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    from_json,
    get,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from ledgersieve.functions.columns import column
from ledgersieve.operators.skew import get_shuffle_partitions

LEVELS = ("region", "rack", "number")
DRAW_BITS = 53
SLICES_PER_PARTITION = 16


class Shard(NamedTuple):
    """A shard's location and relative capacity. A weight of 0 drains the shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards numbered from 0, filling racks and regions in order."""
    racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(shard_id, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for shard_id, rack in enumerate(racks)
    ]


def _build_subtrees(shards: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    groups = defaultdict(list)
    for shard in shards:
        groups[str(getattr(shard, levels[0]))].append(shard)
    return [
        {
            "name": name,
            "weight": math.fsum(shard.weight for shard in members),
            "children": _build_subtrees(members, levels[1:]) if levels[1:] else None,
        }
        for name, members in groups.items()
    ]


def _select_weighted_child(children: Column, seed: Column) -> Column:
    """Select a child with probability proportional to weight by maximising ``log(u) / weight``."""

    def score_child(child: Column, index: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(seed, child["name"]), 64 - DRAW_BITS)
        score = log((bits + 1) / float(1 << DRAW_BITS)) / child["weight"]
        return struct(score.alias("draw"), index.alias("place"))

    return get(children, array_max(transform(children, score_child))["place"])


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a key, which is hashed as a string. Null is a valid key."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Every shard needs its own number.")
    weights = [shard.weight for shard in tree]
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    tree_schema = "string"
    for _ in LEVELS:
        tree_schema = (
            f"array<struct<name: string, weight: double, children: {tree_schema}>>"
        )
    regions = _build_subtrees([shard for shard in tree if shard.weight], LEVELS)
    children = from_json(lit(json.dumps(regions)), tree_schema)
    for level in LEVELS:
        selected = _select_weighted_child(
            children, xxhash64(lit(level), key.cast("string"))
        )
        children = selected["children"]
    return selected["name"].cast("int")


def assign_shards(
    df: DataFrame,
    tree: Sequence[Shard],
    key: str = "doc_id",
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows with the same ``key``, including null, share a shard. Slots are contiguous from 0 and
    ordered by a hash of ``id_cols``, which randomises row order within the shard. Ties get
    adjacent slots. The text is not inspected, and empty input returns no rows.

    To avoid processing a whole shard in one task, each shard is split into hash ranges. Ranges are
    numbered independently and offset by the cumulative row count of the preceding ranges.
    """
    target_slices = (
        SLICES_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
        / len(tree or [None])
    )
    slice_bits = max(math.ceil(math.log2(target_slices)), 4)
    sharded = df.select(
        struct(*map(column, df.drop("shard", "slot").columns)).alias("row"),
        shard_for_key(column(key), tree).alias("shard"),
        xxhash64(*map(column, id_cols)).alias("order"),
    ).withColumn("slice", shiftright("order", 64 - slice_bits))

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("slice"))
    # Safe to broadcast: one row per shard and hash range, regardless of input size.
    offsets = (
        sharded.groupBy("shard", "slice")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("order")
    )
    return sharded.join(broadcast(offsets), ["shard", "slice"]).select(
        "row.*", "shard", (col("before") + row_number - 1).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
