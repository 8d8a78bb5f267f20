"""Tests for resampling sources to their target mixture weights."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stampbook.llm.mixing import MixConfig, mix_sources, plan_mix
from stampbook.llm.queries import source_mix
from tests.comparison import assert_same_rows
from tests.llm.corpora import assert_no_python_udfs, table

SOURCED_DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def test_excess_from_capped_sources_is_redistributed_by_weight(spark):
    word_counts = {"B": 10, "a": 300, "b": 100, "é": 250, None: 340}
    rows = [
        (n, source, "w " * size) for n, (source, size) in enumerate(word_counts.items())
    ]
    plan = plan_mix(table(spark, rows, SOURCED_DOCUMENTS_SCHEMA))
    # The budget is 1,500 words. B and b reach their caps in the first pass and é in the second.
    # The other sources split the remaining 780.
    expected = {"B": 20, "a": 390, "b": 200, "é": 500, None: 390}
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(expected)
    assert_no_python_udfs(plan)


def test_sample_is_prefix_of_pareto_ranking(spark, large_scale):
    rng = random.Random(1)
    sizes = [rng.choice([1, 3, 10, 40]) for _ in range(3000)] + [400]
    docs = table(
        spark,
        [(n, "hot", "w " * size) for n, size in enumerate(sizes)],
        SOURCED_DOCUMENTS_SCHEMA,
    )
    uniform = (F.pmod(F.xxhash64(F.lit(0), "key"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    plan = plan_mix(docs, MixConfig(volume=1.3, preference=lambda size: size))
    rows = plan.withColumn("u", uniform).collect()

    def pareto_rank(row):
        inclusion_prob = (
            0.3 * sum(sizes) * row.size / sum(size * size for size in sizes)
        )
        return (
            row.u / (1 - row.u) / (inclusion_prob / (1 - inclusion_prob))
            if inclusion_prob < 1
            else row.u - 1
        )

    cumulative_size = 0
    for row in sorted(rows, key=pareto_rank):
        assert row.copies == 1 + (cumulative_size + row.size / 2 < 0.3 * sum(sizes))
        cumulative_size += row.size
    sampled_by_size = Counter(row.size for row in rows if row.copies == 2)
    assert (
        sampled_by_size[400] == 1
        and sampled_by_size[1] < sampled_by_size[10] < sampled_by_size[40]
    )


def test_mix_is_deterministic_and_handles_edge_cases(spark):
    rows = [(n, "a", "w " * (n % 7)) for n in range(60)]
    rows += [(None, "a", "x y"), (None, "a", "z"), (1, None, None), (2, "blank", " \n")]
    rows += [(70, "b", "p q r")] * 3 + [(71, "b", "w\u00a0w " * 100_000)]
    docs = table(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    plan = plan_mix(docs).collect()
    assert Counter(plan) == Counter(plan_mix(docs.repartition(7)).collect())
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, _, text in rows]
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(sizes)
    assert len({row.copies for row in plan if row.doc_id == 70}) == 1

    mixed = mix_sources(docs.withColumn("copy", F.lit("extra")))
    assert mixed.columns == [*docs.columns, "copy"]
    expected = [
        (row.doc_id, row.source, n + 1) for row in plan for n in range(row.copies)
    ]
    assert_same_rows(mixed.select("doc_id", "source", "copy"), expected)


def test_explicit_weights_with_unreachable_volume(spark):
    docs = table(
        spark,
        [(1, "a", "w w"), (2, None, "w"), (3, "unlisted", "w")],
        SOURCED_DOCUMENTS_SCHEMA,
    )
    plan = plan_mix(
        docs, MixConfig(weights={"a": 1, None: 0.5}, volume=9, max_copies=3)
    )
    assert {row.doc_id: row.copies for row in plan.collect()} == {1: 3, 2: 3, 3: 0}


def test_source_mix_on_sample_corpus(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = source_mix(spark, sample_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].source_size == sum(
            len(row.text.encode().split()) for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
