"""Traversal of parent-child hierarchies of any depth, handling cycles and missing parents.

Both operators use path doubling, so a tree of depth d takes about log2(d) iterations. Each
iteration is materialized to shared storage to truncate the query plan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.operators.joins import FIELD_BYTES, Lookup
from stampbook.storage import materialize_with_count, materialize_with_metrics

ROOTED = "rooted"
ORPHAN = "orphan"
CYCLE = "cycle"

# Per-path overhead in a lookup table, excluding the node ids.
PATH_HEADER_BYTES = 64


def find_root_paths(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Resolve each `node` to its root via its single `parent`, within each `scope` group.

    `status` is rooted if the path ends at a node without a parent, orphan if it reaches a missing
    node, and cycle if it never ends. Rooted nodes also get their `path`, ordered from root to node.
    """
    initial_status = F.when(F.isnull("parent"), ROOTED)
    paths = edges.withColumns({"path": F.array("node"), "status": initial_status})
    prev_unfinished_count = None
    while True:
        paths, metrics = materialize_with_metrics(
            paths,
            nodes=F.count("*"),
            path_bytes=F.sum(
                PATH_HEADER_BYTES + FIELD_BYTES * F.size("path").cast("bigint")
            ),
            unfinished=F.count_if(F.isnull("status")),
        )
        # While any unfinished path can terminate, at least one does so in each iteration. An
        # iteration without progress therefore means that only cycles remain.
        if metrics["unfinished"] in (0, prev_unfinished_count):
            break
        prev_unfinished_count = metrics["unfinished"]
        paths = _double_paths(paths, scope, metrics["nodes"], metrics["path_bytes"])
    return paths.select(
        *scope,
        "node",
        F.coalesce("status", F.lit(CYCLE)).alias("status"),
        F.when(F.col("status") == ROOTED, F.col("path")).alias("path"),
    )


def _double_paths(
    paths: DataFrame, scope: Sequence[str], node_count: int, path_bytes: int
) -> DataFrame:
    """Extend each unfinished path by prepending the path of its current `parent`."""
    path_state = F.struct("parent", "path", "status").alias("above")
    parent_paths = paths.select(*scope, F.col("node").alias("parent"), path_state)
    lookup = Lookup.of_rows(parent_paths, [*scope, "parent"], node_count, path_bytes)
    extended = lookup.attach(paths.where(F.isnull("status"))).select(
        *scope,
        "node",
        "above.parent",
        F.concat("above.path", "path").alias("path"),
        F.when(F.isnull("above"), ORPHAN)
        .otherwise(F.col("above.status"))
        .alias("status"),
    )
    return paths.where(F.isnotnull("status")).unionByName(extended)


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of `parent` as `(node, ancestor)` pairs, including self-pairs.

    Each pair appears once, even if multiple paths or cycles connect it.
    """
    self_pairs = edges.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("steps")
    )
    closure = self_pairs.union(
        edges.where(F.isnotnull("parent")).select("node", "parent", F.lit(1))
    )
    depth = 1
    while True:
        # Any shortest path longer than `depth` passes through a node exactly `depth` steps away.
        is_frontier = F.col("steps") == depth
        shortest_paths = closure.groupBy("node", "ancestor").agg(
            F.min("steps").alias("steps")
        )
        closure, frontier_size = materialize_with_count(shortest_paths, is_frontier)
        if frontier_size == 0:
            return closure.drop("steps")
        frontier = closure.where(is_frontier).select(
            "node", F.col("ancestor").alias("via")
        )
        extended = frontier.join(closure.withColumnRenamed("node", "via"), "via")
        closure = closure.union(
            extended.select("node", "ancestor", F.col("steps") + depth)
        )
        depth *= 2
