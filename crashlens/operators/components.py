"""Connected components by iterative graph contraction.

In each pass, every task finds the components of its local edges. Nodes seen by several tasks link
those tasks' roots, and these links form the contracted graph for the next pass. As in Lacki,
Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018), a pass
removes a constant fraction of the nodes, so even a chain needs only a logarithmic number of passes.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators import local_components
from crashlens.operators.joins import salted_join
from crashlens.sources.workspace import materialize

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at a time.
BATCHES_PER_CHUNK = 200

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(local_components)


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges as non-null bigints ``a`` and ``b``.

    A component's ID is one of its node IDs. Any path length and node degree is supported.
    """
    needs_merge = F.col("root") != F.col("parent")
    levels = []
    while True:
        roots = materialize(
            _contract(materialize(edges), len(levels), batches_per_chunk)
        )
        levels.append(roots.where(~needs_merge).select("node", "parent"))
        root_links = roots.where(needs_merge)
        if root_links.isEmpty():
            break
        edges = root_links.select(
            F.col("root").alias("a"), F.col("parent").alias("b")
        ).distinct()

    labels = levels.pop().toDF("node", "component")
    for level in reversed(levels):
        resolved = salted_join(
            level, labels.toDF("parent", "component"), ["parent"], "left"
        )
        component = F.coalesce("component", "parent").alias("component")
        labels = materialize(resolved.select("node", component))
    return labels


def _contract(edges: DataFrame, seed: int, batches_per_chunk: int) -> DataFrame:
    """Return each ``node`` with every local ``root`` assigned to it, and the minimum as ``parent``."""
    find_roots = partial(
        local_components.local_roots, seed=seed, batches_per_chunk=batches_per_chunk
    )
    batch_size = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    if edges.count() <= batch_size * batches_per_chunk:
        # All edges fit in one chunk, so this pass resolves every component.
        roots = (
            edges.select("a", "b")
            .coalesce(1)
            .mapInPandas(find_roots, "node bigint, root bigint")
        )
        return roots.withColumn("parent", F.col("root"))
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
    )
    # Range partitioning co-locates a node's edges but can split a high-degree node across tasks.
    # Sorting on both columns ensures that a retried task produces the same chunks and roots.
    sorted_edges = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
        "a", "b"
    )
    roots = sorted_edges.mapInPandas(find_roots, "node bigint, root bigint")
    # A node has at most one row per chunk here, regardless of its degree.
    distinct_roots = roots.repartition("node").distinct()
    return distinct_roots.withColumn(
        "parent", F.min("root").over(Window.partitionBy("node"))
    )
