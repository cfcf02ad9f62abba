"""Entity resolution: match records with different keys by following links transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    substr,
    when,
)

from ledgersieve.feed import Feed
from ledgersieve.functions.columns import column
from ledgersieve.operators.components import connected_components
from ledgersieve.operators.duplicates import drop_null_keys
from ledgersieve.operators.skew import (
    fits_broadcast,
    skew_aware_left_join,
    with_key_aggregates,
)
from ledgersieve.operators.versions import get_latest_rows
from ledgersieve.storage import materialize, materialize_with_metric

# If the chains can be broadcast, pointer jumps need no shuffle, so several run per iteration.
BROADCAST_JUMPS = 3


def _init_chains(df: DataFrame, feed: Feed, link_col: str) -> DataFrame:
    """Return each linked ``node``, its ``target``, and an ``outcome`` if the chain ends there."""
    records = materialize(
        get_latest_rows(df, feed).select(
            column(feed.key).alias("node"), column(link_col).alias("target")
        ),
        "links",
    )
    targets = records.select(
        col("node").alias("target"), col("target").isNull().alias("is_root")
    )
    outcome = when(col("is_root").isNull(), "missing").when(col("is_root"), "resolved")
    return skew_aware_left_join(
        drop_null_keys(records, "target"), targets, "target", ["node"]
    ).select(
        "node", "target", lit(1).cast("long").alias("depth"), outcome.alias("outcome")
    )


def _pointer_jump(chains: DataFrame) -> DataFrame:
    """Extend each pending chain by its target's chain, at least doubling it unless it ends."""
    is_pending = col("outcome").isNull()
    next_hops = chains.select(
        col("node").alias("via"), struct("target", "depth", "outcome").alias("onward")
    )
    extended = chains.filter(is_pending)
    for _ in range(BROADCAST_JUMPS if fits_broadcast(next_hops) else 1):
        with_join_key = extended.withColumn("via", when(is_pending, col("target")))
        extended = skew_aware_left_join(
            with_join_key, next_hops, "via", ["node"]
        ).selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(outcome, onward.outcome) AS outcome",
        )
    return extended.union(chains.filter(~is_pending))


def resolve_replacement_chains(df: DataFrame, feed: Feed, link_col: str) -> DataFrame:
    """Follow ``link_col`` from each record's latest version to the root record it corrects.

    The ``outcome`` is ``resolved`` if the chain ends at a record without a link, ``missing`` if it
    ends at a key that was never delivered, and ``cycle`` if it never ends. Pointer jumping
    multiplies the distance covered in each iteration. If an iteration completes no chain, all
    pending chains lead to cycles: any longer finite chain would contain a shorter one that the
    iteration would have completed.
    """
    pending_metric = count_if(col("outcome").isNull())
    initial_chains = _init_chains(df, feed, link_col)
    chains, num_pending = materialize_with_metric(
        initial_chains, "chains", pending_metric
    )
    prev_num_pending = None
    while num_pending not in (0, prev_num_pending):
        prev_num_pending = num_pending
        chains, num_pending = materialize_with_metric(
            _pointer_jump(chains), "chains", pending_metric
        )
    is_complete = col("outcome").isNotNull()
    return chains.select(
        col("node").alias(feed.key),
        when(is_complete, col("target")).alias("root_id"),
        when(is_complete, col("depth")).alias("depth"),
        coalesce("outcome", lit("cycle")).alias("outcome"),
    )


def group_linked_keys(df: DataFrame, key: str, other_key: str) -> DataFrame:
    """Group string keys that are connected through shared values of ``other_key``.

    Null and empty keys are excluded. ``group_id`` is the group's smallest key,
    ``group_transactions`` counts its keys and ``group_entries`` counts its ``other_key`` values.
    """
    # Model both key types as nodes, distinguished by a prefix, to avoid generating key pairs.
    src = concat(lit("k"), column(key))
    dst = concat(lit("o"), column(other_key).cast("string"))
    edges = df.filter(column(key) != "").select(
        src.alias("a"), coalesce(dst, src).alias("b")
    )
    is_key = col("node").startswith("k")
    members = connected_components(edges).withColumn(
        "_key", when(is_key, substr("node", lit(2)))
    )
    aggs = {
        "group_id": F.min("_key"),
        "group_transactions": count("_key"),
        "group_entries": count_if(~is_key),
    }
    return (
        with_key_aggregates(members, "component", aggs, ["node"])
        .filter(is_key)
        .select(col("_key").alias(key), *aggs)
    )
