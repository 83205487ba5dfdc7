"""Connected components of records that share identifiers.

Records and their identifiers form a graph; a record is linked to every identifier it carries.
Components are found with the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in a logarithmic
number of rounds. Every round is a few aggregations and joins over the edge list, and each
round's edges are checkpointed so the lineage stays short and a lost executor recomputes one
round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from regweave.session import checkpoint_root, stored

MAX_ROUNDS = 64


def shared_value_links(rows: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` that connect all nodes with the same value, from rows of ``node`` and ``value``.

    Each node is linked to the least node with that value. A value that only one node has gives no edge, so rows that
    share nothing cost no rounds. Nulls are never shared.
    """
    rows = rows.filter(F.col("node").isNotNull() & F.col("value").isNotNull()).distinct()
    shared = rows.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1").select("value")
    # Only shared values are sorted for their least node.
    rows = stored(rows.join(shared, "value", "left_semi"), "shared-values")
    least = rows.groupBy("value").agg(F.min("node").alias("v"))
    return rows.join(least, "value").filter("node != v").select(F.col("node").alias("u"), "v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    bigger = both.filter(F.col("v") > F.col("u"))
    return bigger.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = directed.groupBy("u").agg(F.min("v").alias("m"))
    moved = directed.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    to_min = mins.select("u", F.col("m").alias("v"))
    return moved.unionByName(to_min).filter(F.col("u") != F.col("v")).distinct()


def _materialise(df: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Persist, then checkpoint from the persisted blocks; release the previous round."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    if previous is not None:
        previous.unpersist()
    return out


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label every node of an undirected edge list ``(u, v)`` with the least node of its component.

    Node values must be non-null and comparable (strings compare in code-point order). Returns
    ``(node, component)`` for every node that appears in an edge.
    """
    checkpoint_root(edges.sparkSession)
    # The edge list feeds both the node list and the first round; persisting it computes its
    # lineage (often a whole registry) once.
    edges = edges.select("u", "v").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = _materialise(edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node")))
                         .filter(F.col("node").isNotNull()).distinct())
    current = _materialise(edges.filter(F.col("u").isNotNull() & F.col("v").isNotNull())
                           .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                           .filter(F.col("u") != F.col("v")).distinct())
    edges.unpersist()
    n_current = current.count()
    for _ in range(max_rounds):
        after = _materialise(_small_star(_large_star(current)))
        n_after = after.count()
        same = n_after == n_current and after.join(current, ["u", "v"], "left_anti").isEmpty()
        current, n_current = after, n_after
        if same:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # After convergence every edge points from a node to its component's least node.
    labels = current.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component"))
    labels = labels.groupBy("node").agg(F.min("component").alias("component"))
    return (nodes.join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
