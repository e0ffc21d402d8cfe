"""Connected components for clustering transitively linked rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from vigilake.operators.skew import lookup
from vigilake.sources.scratch import compact_partitions, materialize, measured

EDGES_PER_CHUNK = 2_000_000


def cluster_by_shared_keys(df: DataFrame, keys: Column) -> DataFrame:
    """Add a `cluster` id common to all rows connected through shared keys, and a `linked` flag.

    `keys` is an array column; a row that shares no key forms an unlinked singleton cluster. Each row
    is connected only to the first row with the same key, so the edge count is linear in the rows per key.
    """
    nodes = materialize(df.withColumn("node", monotonically_increasing_id()))
    node_keys = nodes.select("node", explode(keys).alias("key"))
    hubs = materialize(
        node_keys.groupBy("key")
        .agg(F.min("node").alias("hub"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup(node_keys, hubs, ["key"], "inner").select(
        col("node").alias("a"), col("hub").alias("b")
    )
    singleton_cluster = struct(lit(-1).alias("depth"), col("node").alias("root"))
    return (
        nodes.join(connected_components(edges), "node", "left")
        .withColumns(
            {
                "linked": col("cluster").isNotNull(),
                "cluster": coalesce("cluster", singleton_cluster),
            }
        )
        .drop("node")
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the `cluster` of each `node` connected to another node. `edges` has bigint columns `a` and `b`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into
    the smallest connected node visible within a task, then rehashes the ids, so the expected number
    of iterations is logarithmic in the component size, even for a long chain.
    """
    # A plain `!=` would turn the upstream lookup that produced the edges into a true inner join.
    edges, edge_count = measured(
        edges.filter(~col("a").eqNullSafe(col("b"))), count("*")
    )
    root_mappings = []
    while True:
        roots = materialize(
            compact_partitions(
                _find_local_roots(edges, edges_per_chunk), 2 * edge_count
            )
        )
        root_mappings.append(roots)
        edges, edge_count = measured(
            compact_partitions(_contract_edges(edges, roots), edge_count), count("*")
        )
        if not edge_count:
            break

    # Compose the mappings in reverse so every join but the last runs on the small graphs of later iterations.
    clusters = None
    for depth, roots in reversed(list(enumerate(root_mappings))):
        cluster_at_depth = struct(lit(depth).alias("depth"), "root")
        if clusters is None:
            clusters = roots.select("node", cluster_at_depth.alias("cluster"))
        else:
            joined = lookup(roots, clusters.withColumnRenamed("node", "root"), ["root"])
            clusters = joined.select(
                "node", coalesce("cluster", cluster_at_depth).alias("cluster")
            )
    return materialize(clusters) if len(root_mappings) > 1 else clusters


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        with_root = lookup(
            edges, roots.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = with_root.drop(endpoint).withColumnRenamed("root", endpoint)
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_local_roots(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Map each `node` to a `root` in the same component, rehashed as its id for the next iteration."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def union_find(batches):
        import numpy as np
        import pyarrow as pa

        endpoints = np.concatenate(
            [batch[endpoint].to_numpy() for endpoint in ("a", "b") for batch in batches]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "root": nodes[root]})

    def process_partition(batches):
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += batch.num_rows
            if num_rows >= edges_per_chunk:
                yield union_find(chunk)
                chunk, num_rows = [], 0
        if chunk:
            yield union_find(chunk)

    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    return (
        symmetric_edges.hint("rebalance", "a")
        .sortWithinPartitions("a")
        .mapInArrow(process_partition, "node bigint, root bigint")
        .groupBy("node")
        # xxhash64 is one-to-one on a single bigint, so the new ids cannot collide.
        .agg(xxhash64(F.min("root")).alias("root"))
    )
