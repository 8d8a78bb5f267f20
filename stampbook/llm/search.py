"""Exact top-k inner-product search with the threshold algorithm.

Each shard of vectors is sorted once per dimension. A query scans all the sorted lists, descending
where its component is positive and ascending otherwise, and scores each vector it visits. The
values at the current depth give an upper bound on the score of every unvisited vector, so the scan
stops when that bound falls below the k-th best score. See Fagin, Lotem and Naor, "Optimal
aggregation algorithms for middleware", 2001.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampbook.llm.corpus import explode_buckets, hash_bucket
from stampbook.storage import materialize_with_metrics

# A task holds one vector shard and one query block, each with about this many components.
BLOCK_COMPONENTS = 1 << 19
_INITIAL_DEPTH = 8
_MAX_SCORE = 2**63 - 1


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to `floor(scale * x)`, so that scores are exact integers.

    Returns null if the vector is null or contains a null or non-finite component.
    """
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`, as produced by `quantize`. A query never
    matches its own id, ties are broken by the smaller id, and all candidates are returned if there
    are fewer than `k`. Rows with a null id or vector are dropped, and duplicate ids keep only their
    smallest vector. Shorter vectors are zero-padded, and scores are clamped to the 64-bit range.
    If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, vector_count, vector_width = _stored(vectors)
    queries, query_count, query_width = _stored(queries)
    width = max(vector_width, query_width, 1)
    shard_count = vector_count * width // block_components + 1
    block_count = query_count * width // block_components + 1
    shards = vectors.withColumn("shard", hash_bucket(shard_count, "vec_id"))
    blocks = queries.withColumn("block", hash_bucket(block_count, "vec_id"))
    top_k_per_shard = (
        shards.withColumn("block", explode_buckets(block_count))
        .groupBy("shard", "block")
        .cogroup(
            blocks.withColumn("shard", explode_buckets(shard_count)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(
            lambda shard, block: _search_block(shard, block, width, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = top_k_per_shard.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


class SortedListIndex:
    """An index over a shard's vectors, with row indices sorted by each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1)
        self.reach = np.abs(vectors.astype(float)).max(axis=0, initial=0)
        self.lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` ids and scores, excluding `query_id`, and the number of rows visited."""
        dimensions = np.arange(len(query))
        directions = (query > 0).astype(int)
        if np.abs(query.astype(float)) @ self.reach > _MAX_SCORE / 2:
            query = query.astype(object)
        unvisited = self.ids != query_id
        ids = scores = np.empty(0, np.int64)
        depth = 0
        while unvisited.any():
            batch = self.lists[
                directions, dimensions, depth : max(2 * depth, _INITIAL_DEPTH)
            ]
            depth += batch.shape[1]
            in_batch = np.zeros_like(unvisited)
            in_batch[batch] = True
            rows = np.flatnonzero(in_batch & unvisited)
            unvisited[rows] = False

            new_scores = _compute_scores(self.vectors[rows], query)
            if len(scores) == k:
                is_candidate = new_scores >= scores[-1]
                rows = rows[is_candidate]
                new_scores = new_scores[is_candidate]
            ids = np.append(ids, self.ids[rows])
            scores = np.append(scores, new_scores)
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]

            (upper_bound,) = _compute_scores(
                self.vectors[batch[:, -1], dimensions][None], query
            )
            # Compare strictly: an unvisited row with an equal score could win the tie-break on id.
            if len(scores) == k and upper_bound < scores[-1]:
                break
        return ids, scores, int((~unvisited).sum())


def _compute_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products clamped to int64. A query that could overflow must use Python ints."""
    return np.clip(vectors @ query, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _stored(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the non-null, deduplicated vectors; return them, their count and max length."""
    valid_df = df.select(F.col("vec_id").cast("bigint"), "vector").dropna()
    materialized_df, metrics = materialize_with_metrics(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")),
        count=F.count("*"),
        width=F.max(F.size("vector")),
    )
    return materialized_df, metrics["count"], metrics["width"] or 0


def _search_block(shard: pa.Table, block: pa.Table, width: int, k: int) -> pa.Table:
    index = SortedListIndex(
        shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], width)
    )
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(
        block["vec_id"].to_numpy(), _to_matrix(block["vector"], width)
    ):
        ids, scores, _ = index.search(query_id, query, k)
        results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
