"""Tests for the Chosen Path similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from stampbook.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from stampbook.llm.queries import near_duplicate_groups
from tests.llm.corpora import generate_text, generate_words, table


def brute_force_near_duplicates(rows):
    def get_shingles(text):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        overlap = len(left & right)
        if roots[a] != roots[b] and 100 * overlap >= 75 * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return Counter(
        (doc_id, len(s), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, s in shingle_sets
    )


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for pos in rng.sample(range(len(words)), num_edits):
        edited[pos] = generate_text(rng, 1)
    return " ".join(edited)


def test_threshold_pairs_transitive_matches_and_edge_cases(spark):
    rng, texts = random.Random(1), []
    for prefix_length in [79, 78] * 60:
        words = generate_words(rng, 104)
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    chain_words = generate_words(rng, 400)
    long_doc_words = generate_words(rng, 80_000)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(long_doc_words),
        apply_random_edits(rng, long_doc_words, 500),
        " ".join(long_doc_words[:30_000]),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two words more",
        "É",
        "é",
    ]
    texts += ["echo " * 5, "echo " * 500, "echo " * 4]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[0]),
        (3, texts[4]),
        (-5, texts[9]),
    ]
    actual = Counter(map(tuple, find_near_duplicates(table(spark, rows)).collect()))
    assert actual == brute_force_near_duplicates(rows)
    assert actual[1, 75, 0, False] == actual[7, 74, 7, True] == 1


def test_large_clusters_with_deep_nodes_and_many_tiles(spark, large_scale):
    rng = random.Random(2)
    base_words = generate_words(rng, 120)
    other_words = generate_words(rng, 90)
    footer = generate_text(rng, 40)
    texts = [apply_random_edits(rng, base_words, rng.randrange(7)) for _ in range(150)]
    texts += [
        apply_random_edits(rng, base_words[:95] + other_words[:25], rng.randrange(2))
        for _ in range(30)
    ]
    texts += [" ".join(other_words)] * 100 + [
        f"{generate_text(rng, 30)} {footer}" for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    settings = NearDuplicateSettings(leaf_size=6, max_depth=3, tile_shingles=10_000)
    actual = find_near_duplicates(table(spark, rows), settings).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b c"),
        (1, "A b c"),
        (1, "A b c"),
        (3, None),
        (4, None),
        (None, "a b c"),
    ]
    docs = table(spark, [*rows, (None, "a b c"), (5, "x"), (5, "y")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (1, "A b c"),
        (3, None),
        (4, None),
        (None, "a b c"),
        (None, "a b c"),
        (5, "y"),
    ]
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(expected)


def test_tree_count_increases_with_recall_and_depth():
    default_count = NearDuplicateSettings().tree_count
    assert (
        NearDuplicateSettings(recall=0.9).tree_count
        < default_count
        < NearDuplicateSettings(max_depth=12).tree_count
    )
    assert NearDuplicateSettings(percent=100).tree_count == 1
    with pytest.raises(ValueError):
        NearDuplicateSettings(recall=1)


def test_near_duplicate_groups_on_sample_corpus(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = near_duplicate_groups(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(rows)
