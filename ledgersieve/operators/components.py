"""Connected components via iterative, partition-local graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    xxhash64,
)

from ledgersieve.operators.skew import skew_aware_left_join
from ledgersieve.storage import materialize, materialize_with_metric

EDGES_PER_CHUNK = 1_000_000


def _local_roots(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Map each ``node`` to its component's ``root`` within each chunk of a partition's edges.

    The root is the node with the smallest seeded hash, so chunks tend to pick the same root. The
    helpers are nested so that they are pickled by value when sent to the executors.
    """

    def find_root_indices(
        left: np.ndarray, right: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        parent = np.arange(num_nodes)
        while not np.array_equal(a := parent[left], b := parent[right]):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
        return parent

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate(
            [chunk["hash_a"].to_numpy(), chunk["hash_b"].to_numpy()]
        )
        hash_order = np.argsort(hashes, kind="stable")
        left, right = np.split(np.argsort(hash_order)[codes], 2)
        nodes = endpoints.dictionary.take(hash_order)
        roots = nodes.take(find_root_indices(left, right, len(nodes)))
        return pa.record_batch({"node": nodes, "root": roots})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield contract_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield contract_chunk(pa.Table.from_batches(buffer))

    hashed = edges.withColumns(
        {f"hash_{end}": xxhash64(lit(seed), end) for end in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return hashed.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a member of its ``component``.

    In each iteration, tasks contract their edges to one root per local component. Nodes shared by
    several tasks link those roots, and the links form the next, smaller graph. A high-degree node
    therefore yields one row per task, and long paths shrink by a constant factor per iteration.
    The edge count sets the number of tasks, one per chunk, and iteration stops once the edges fit
    in a single chunk. Each iteration is materialized to shared storage, so losing an executor
    costs at most one iteration.
    """

    def compute_roots(edges: DataFrame, edge_count: int) -> DataFrame:
        num_partitions = max(math.ceil(edge_count / edges_per_chunk), 1)
        chunks = (edges.distinct() if num_partitions > 1 else edges).coalesce(
            num_partitions
        )
        # Sorting keeps chunk boundaries deterministic on task retry and co-locates neighbours.
        return _local_roots(
            chunks.sortWithinPartitions("b", "a"), len(mappings), edges_per_chunk
        )

    mappings = []
    min_root = min_by("root", struct(xxhash64("root"), "root")).over(
        Window.partitionBy("node")
    )
    is_link = col("root") != col("component")
    edges, edge_count = materialize_with_metric(
        edges.select("a", "b"), "edges", count("*")
    )
    while edge_count > edges_per_chunk:
        assigned = (
            compute_roots(edges, edge_count)
            .withColumn("component", min_root)
            .distinct()
        )
        merged, edge_count = materialize_with_metric(
            assigned, "components", count_if(is_link)
        )
        mappings.append(merged.filter(~is_link).drop("root"))
        edges = merged.filter(is_link).select(
            col("root").alias("a"), col("component").alias("b")
        )

    labels = materialize(
        compute_roots(edges, edge_count).toDF("node", "component"), "components"
    )
    for mapping in reversed(mappings):
        joined = skew_aware_left_join(
            mapping, labels.toDF("component", "final"), "component", ["node"]
        )
        final_component = coalesce("final", "component").alias("component")
        labels = materialize(joined.select("node", final_component), "components")
    return labels
