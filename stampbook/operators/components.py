"""Connected components by iterative graph contraction.

Each iteration merges every node into the lowest-ranked node it is connected to within some block
of edges, then rewrites the edges between the remaining nodes. Ranks are hashes reseeded on each
iteration, so even a long chain shrinks by a constant factor and the number of iterations is
logarithmic in the component size. See Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020.
"""

import sys
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.operators.joins import Lookup
from stampbook.storage import (
    coalesce_by_row_count,
    materialize,
    materialize_with_count,
    new_scratch_path,
    scratch_scope,
)

# Number of Arrow batches a task holds in memory: one million edges at the default batch size.
BATCHES_PER_BLOCK = 100

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the bigint edges `(a, b)` with its component's `lowest_node` and `size`."""
    spark = edges.sparkSession
    path = new_scratch_path(spark, "labels")
    with scratch_scope(spark):
        labels, node_count = _contract_graph(edges)
        labels.write.parquet(path)
    labels = spark.read.schema(labels.schema).parquet(path)
    component_stats = labels.groupBy("label").agg(
        F.min("node").alias("lowest_node"), F.count("*").alias("size")
    )
    return (
        Lookup.of_rows(component_stats, ["label"], node_count)
        .attach(labels)
        .drop("label")
    )


def _contract_graph(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return each `node` with its component `label`, along with the node count."""
    edges, edge_count = materialize_with_count(edges)
    labels, node_count = None, 0
    for seed in count():
        merges = _compute_merges(coalesce_by_row_count(edges, edge_count), seed)
        merges, merge_count = materialize_with_count(
            coalesce_by_row_count(merges, edge_count)
        )
        if labels is None:
            labels, node_count = merges, merge_count
        else:
            labels = materialize(_apply_merges(labels, "label", merges, merge_count))
        contracted = (
            _apply_merges(
                _apply_merges(edges, "a", merges, merge_count), "b", merges, merge_count
            )
            .where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        edges, edge_count = materialize_with_count(
            coalesce_by_row_count(contracted, edge_count)
        )
        if edge_count == 0:
            return labels, node_count


def _compute_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to `label`, the node it is merged into."""
    ranked = edges.select(
        "a", "b", *[F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")]
    )
    return (
        ranked.mapInArrow(_label_partition, "node bigint, label bigint, rank bigint")
        .groupBy("node")
        .agg(F.min_by("label", "rank").alias("label"))
    )


def _apply_merges(
    df: DataFrame, column: str, merges: DataFrame, merge_count: int
) -> DataFrame:
    lookup = Lookup.of_rows(merges.toDF(column, "_moved_to"), [column], merge_count)
    return (
        lookup.attach(df)
        .withColumn(column, F.coalesce("_moved_to", column))
        .drop("_moved_to")
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while block := list(islice(batches, BATCHES_PER_BLOCK)):
        yield _label_block(pa.Table.from_batches(block))


def _label_block(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node reachable within this block of edges."""
    a, b, rank_a, rank_b = (column.to_numpy() for column in edges.columns)
    nodes, first_idx, edge_idx = np.unique(
        np.append(a, b), return_index=True, return_inverse=True
    )
    ranks = np.append(rank_a, rank_b)[first_idx]
    order = np.argsort(ranks, kind="stable")
    nodes = nodes[order]
    ranks = ranks[order]
    edge_idx = np.argsort(order)[edge_idx].reshape(2, -1)

    # Union-find over nodes indexed by rank: link each edge's higher root to its lower root.
    parent = np.arange(len(nodes))
    while (parent[edge_idx[0]] != parent[edge_idx[1]]).any():
        roots = parent[edge_idx]
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.record_batch(
        {"node": nodes, "label": nodes[parent], "rank": ranks[parent]}
    )
