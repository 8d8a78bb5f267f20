"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
import re
from collections import Counter

from stampbook.llm.decontamination import (
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from stampbook.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    assert_matches_definition,
    assert_no_python_udfs,
    generate_text,
    generate_words,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(docs, items):
    ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, text in set(docs):
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if ids := ids_by_ngram.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start + 1, start + width + 1))
                    matched_ids.update(ids - {None})
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(matched_ids)
        ), is_contaminated


def assert_matches_brute_force(spark, docs, items):
    contamination = find_contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA)
    )
    rows = [
        (
            row.doc_id,
            row.n_words,
            tuple(row.hit_words),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in contamination.collect()
    ]
    assert Counter(rows) == Counter(brute_force_contamination(docs, items))
    assert_no_python_udfs(contamination)
    return {row[0]: row[-1] for row in rows}


def test_short_items_normalization_threshold_and_edge_cases(spark):
    rng = random.Random(1)
    item = generate_words(rng, 20)
    window = " ".join(item[3:16])
    items = [
        (1, " ".join(item)),
        (10, window),
        (10, window),
        (2, "Two, words!"),
        (None, "Émile"),
    ]
    docs = [
        (1, f"{generate_text(rng, 247)} {window}"),
        (2, f"{generate_text(rng, 248)} {window}"),
        (3, " ".join(item[:12])),
        (4, "...two_WORDS two words"),
        (5, "émile"),
        (6, f"{generate_text(rng, 60_000)} {'-'.join(item)}"),
        *[
            (7, None),
            (8, ""),
            (9, "?!"),
            (None, "Émile"),
            (None, "Émile"),
            (None, "other"),
        ],
    ]
    flags = assert_matches_brute_force(spark, docs, [*items, (3, None), (4, " - ")])
    assert [flags[n] for n in range(1, 8)] == [
        True,
        False,
        False,
        True,
        False,
        False,
        False,
    ]


def test_benchmark_above_broadcast_limit_is_processed_in_shards(spark, large_scale):
    rng = random.Random(2)
    items = [(n, generate_text(rng, 40)) for n in range(25)]
    docs = [(n, f"{items[n][1][40:200]} x {items[n + 1][1]}") for n in range(20)]
    assert_matches_brute_force(spark, docs, items)


def test_empty_tables(spark):
    assert assert_matches_brute_force(spark, [(1, "some words")], []) == {1: False}
    assert assert_matches_brute_force(spark, [], [(1, "some words")]) == {}


def test_drops_contaminated_documents_or_removes_spans(spark):
    clean_text = "fine " * 50
    docs = table(
        spark,
        [(1, "(Well: TWO words, é.)"), (1, None), (None, f"{clean_text}two words")],
    )
    contamination = find_contamination(
        docs, table(spark, [(1, "two words")], ITEMS_SCHEMA)
    )
    filtered = drop_contaminated(docs, contamination)
    stripped = remove_benchmark_spans(docs, contamination)
    assert filtered.columns == stripped.columns == docs.columns
    assert {row[:2] for row in filtered.collect()} == {
        (1, None),
        (None, f"{clean_text}two words"),
    }
    assert {row[:2] for row in stripped.collect()} == {
        (1, "(Well: é.)"),
        (1, None),
        (None, clean_text),
    }


def test_removes_spans_when_matches_exceed_broadcast_limit(spark, large_scale):
    docs = table(
        spark, [(1, "clean"), (2, None), *[(None, "just two words here")] * 200]
    )
    contamination = find_contamination(
        docs, table(spark, [(1, "two words")], ITEMS_SCHEMA)
    )
    actual = Counter(
        row[:2] for row in remove_benchmark_spans(docs, contamination).collect()
    )
    assert actual == {(1, "clean"): 1, (2, None): 1, (None, "just here"): 200}


def test_benchmark_overlap_on_sample_corpus(spark, sample_dir):
    assert_matches_definition(spark, benchmark_overlap, sample_dir)
