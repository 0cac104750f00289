"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    ifnull,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tracklode.operators.joins import lookup_join
from tracklode.sources.workspace import LoopState, materialize

# Maximum number of edges that a task holds in memory at a time.
CHUNK_EDGES = 1_000_000


def star_edges(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Connect nodes that share a key, with one edge from each node `a` to the key's smallest node `b`."""
    hubs = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("b"), count("*").alias("nodes"))
        .filter(col("nodes") > 1)
    )
    return lookup_join(df, hubs, keys).select(col(node_col).alias("a"), "b")


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return each `node` of the undirected edges (`a`, `b`) with its `component`, identified by a member node.

    Each iteration contracts every node into the minimum-hash node it is known to be connected to,
    considering at least its direct neighbours. The hash changes every iteration, so even a long chain
    shrinks by a constant fraction each time. Fully contracted components drop out of the graph, and
    the edges of a high-degree node stay distributed across tasks.
    """
    graph = LoopState(_simplify_edges(edges))
    mappings = []
    while not graph.rows.isEmpty():
        candidates = _find_chunk_representatives(graph.rows, len(mappings), chunk_edges)
        mapping = materialize(
            candidates.groupBy("node").agg(min_by("leader", "hash").alias("component"))
        )
        mappings.append(mapping)
        relabelled_edges = lookup_join(
            lookup_join(graph.rows, mapping.toDF("a", "new_a"), ["a"]),
            mapping.toDF("b", "new_b"),
            ["b"],
        )
        graph.advance(
            _simplify_edges(relabelled_edges.select("new_a", "new_b").toDF("a", "b"))
        )

    labels = mappings.pop() if mappings else graph.rows.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = resolved.select(
            "node", ifnull("final", "component").alias("component")
        )
    return labels


def assign_clusters(
    nodes: DataFrame, node_col: str, edges: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Add `family` (the component's first node by `order`) and `family_size`. Isolated nodes are singleton clusters."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    connected_nodes = materialize(
        components.join(nodes.select(*dict.fromkeys([node_col, *order])), node_col)
    )
    clusters = connected_nodes.groupBy("component").agg(
        min_by(node_col, struct(*order)).alias("family"),
        count("*").alias("family_size"),
    )
    assignments = lookup_join(
        connected_nodes.select(node_col, "component"), clusters, ["component"]
    ).drop("component")
    return (
        nodes.join(assignments, node_col, "left")
        .withColumn("family", ifnull("family", node_col))
        .fillna({"family_size": 1})
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    canonical_edges = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.distinct()


def _find_chunk_representatives(
    edges: DataFrame, iteration: int, chunk_edges: int
) -> DataFrame:
    """Within each chunk of edges, map every `node` to its `leader`: the connected node with the minimum `hash`."""

    # Nested functions are serialized with the task, so executors do not need this package installed.
    def find_representatives(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = (
            pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices.to_numpy()] = np.concatenate(
            [chunk["hash_a"], chunk["hash_b"]]
        )
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[endpoints.indices.to_numpy()], 2)
        root = np.arange(len(hash_order))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(root),
                "hash": hashes[hash_order][root],
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), chunk_edges):
                batch_slice = batch.slice(start, chunk_edges)
                if sum(map(len, buffer)) + len(batch_slice) > chunk_edges:
                    yield find_representatives(pa.Table.from_batches(buffer))
                    buffer = []
                buffer.append(batch_slice)
        if buffer:
            yield find_representatives(pa.Table.from_batches(buffer))

    node_type = dict(edges.dtypes)["a"]
    hashed_edges = edges.withColumns(
        {f"hash_{end}": xxhash64(lit(iteration), end) for end in "ab"}
    )
    return hashed_edges.mapInArrow(
        process_partition, f"node {node_type}, leader {node_type}, hash bigint"
    )
