"""Tests for threshold-algorithm top-k search against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stampbook.llm.queries import nearest_vectors
from stampbook.llm.search import SortedListIndex, quantize, top_k
from tests.llm.corpora import assert_matches_definition, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def run_top_k(spark, rows, **options):
    vectors = table(spark, rows, EMBEDDINGS_SCHEMA).withColumn(
        "vector", quantize(F.col("embedding"))
    )
    return sorted(
        map(tuple, top_k(vectors, vectors.where("vec_id % 5 = 0"), **options).collect())
    )


def brute_force_top_k(rows, k=10):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 5 == 0):
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("block_components", [200, 1 << 19])
def test_ties_negative_components_and_edge_cases(spark, block_components):
    rng = random.Random(1)
    rows = [
        (n, [rng.choice([-1.0, -0.3, 0.0, 0.5]) for _ in range(3)])
        for n in range(-20, 300)
    ]
    rows += [(300, []), (305, [0.9]), (310, [0.1, 0.2, 0.3, 4e5]), (315, [1e12, -1e12])]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    ignored_rows = [
        *[(400 + 5 * n, v) for n, v in enumerate(invalid_vectors)],
        (None, [9.0]),
        (305, [7.0]),
    ]
    actual = run_top_k(
        spark, [*rows, *rows[:9], *ignored_rows], block_components=block_components
    )
    assert actual == list(brute_force_top_k(rows))


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0])], [(1, [1.0])]]
)
def test_fewer_candidates_than_k(spark, rows):
    assert run_top_k(spark, rows) == list(brute_force_top_k(rows))


def test_scores_saturate_on_int64_overflow(spark):
    actual = run_top_k(
        spark, [(0, [1e12]), (1, [-1e12]), (2, [1.0]), (3, [1e300]), (4, [1e9])]
    )
    int64_max = 2**63 - 1
    assert [row[2:] for row in actual] == [
        (3, int64_max),
        (4, int64_max),
        (2, 2**20 * 10**12),
        (1, -int64_max),
    ]


def test_search_terminates_early_when_scores_exceed_upper_bound():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    query = np.array([5, -7, 2])
    ids, scores, num_visited = SortedListIndex(np.arange(len(vectors)), vectors).search(
        -1, query, 10
    )
    assert ids.tolist() == np.argsort(-vectors @ query, kind="stable")[:10].tolist()
    assert (scores == vectors[ids] @ query).all() and num_visited < len(vectors) / 3


def test_nearest_vectors_on_sample_embeddings(spark, sample_dir):
    assert_matches_definition(spark, nearest_vectors, sample_dir)
