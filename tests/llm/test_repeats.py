"""Tests for substring deduplication against a brute-force sliding-window count."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from stampbook.llm.queries import substring_dedup
from stampbook.llm.repeats import remove_repeats
from tests.llm.corpora import (
    assert_matches_definition,
    generate_text,
    generate_words,
    table,
)


def brute_force_remove_repeats(rows, width):
    tokenized = [re.findall(r"[^ \t-\r]+", text or "") for _, text in rows]
    windows = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)] for w in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized, windows):
        removed = {
            i + k
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for k in range(width)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduplicated = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), deduplicated


def assert_matches_brute_force(spark, rows, width, **options):
    result = remove_repeats(table(spark, rows), width, **options).collect()
    actual = [(*row[:3], tuple(map(tuple, row.repeats)), row.text) for row in result]
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, width))


def test_removes_repeats_at_any_offset_unless_shorter_than_window(spark):
    rng, rows = random.Random(1), []
    for offset in range(40):
        for length in (34, 35):
            passage = generate_text(rng, length)
            for prefix_length in (offset, rng.randrange(40)):
                rows.append(
                    (
                        len(rows),
                        f"{generate_text(rng, prefix_length)} {passage} x{len(rows)}",
                    )
                )
    assert_matches_brute_force(spark, rows, 35, chunk_bytes=4000)
    assert [row[2] for row in brute_force_remove_repeats(rows[:4], 35)] == [
        0,
        0,
        35,
        35,
    ]


@pytest.mark.parametrize("width", [1, 2, 7, 10])
def test_dense_overlapping_repeats(spark, width):
    rng = random.Random(width)
    rows = [
        (n, generate_text(rng, rng.randrange(60), 2 + 900 // width**4))
        for n in range(25)
    ]
    assert_matches_brute_force(spark, rows, width, chunk_bytes=300)


def test_edge_cases(spark):
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 40)
    frequent_text = generate_text(rng, 50)
    long_doc_words = generate_words(rng, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "short\u00a0but\x1cone  \x00 word"),
        (4, "short\u00a0but\x1cone  \x00 word"),
        (None, duplicate_text),
        (None, duplicate_text.replace(" ", "\n\t")),
        (5, duplicate_text.upper()),
        (6, "echo " * 35),
        (7, "again " * 36),
        (8, " ".join(long_doc_words + long_doc_words[30_000:30_050])),
        *[(100 + n, frequent_text) for n in range(200)],
    ]
    assert_matches_brute_force(spark, rows, 35, chunk_bytes=50_000)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 35)


def test_texts_are_shuffled_once(spark, sample_dir):
    result = substring_dedup(spark, sample_dir)
    result.collect()
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_substring_dedup_on_sample_corpus(spark, sample_dir):
    assert_matches_definition(spark, substring_dedup, sample_dir)
