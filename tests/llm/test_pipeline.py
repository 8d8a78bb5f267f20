"""Tests for the corpus pipeline. All documents, insults and addresses are synthetic."""

import random

import pytest

import corpus_pipeline
from stampbook.storage import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text, table
from tests.tables import LARGE_SCALE_SETTINGS, session_settings

FULL_DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    texts = {n: generate_text(rng, 80) for n in range(150)}
    texts |= {n: f"nitwit {generate_text(rng, 80)} nitwit" for n in range(200, 240)}
    return texts | {
        300: texts[1],
        301: f"{texts[2]} more",
        400: f"{generate_text(rng, 20)} What is the answer? {generate_text(rng, 20)}",
        500: "write to jo@mail.example",
        600: None,
        601: "",
        602: generate_text(rng, 50_000),
        None: "no id",
    }


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory, texts):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        (n, text, None, "a" if (n or 0) % 3 else None, None)
        for n, text in texts.items()
    ]
    labels = [(n, int(n >= 200)) for n in [*range(120), *range(200, 230)]]
    tables = {
        "documents": table(spark, [*docs, docs[0]], FULL_DOCUMENTS_SCHEMA),
        "labels": table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": table(
            spark, [(1, "what is the answer")], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(
    spark, corpus_dir, texts, monkeypatch
):
    outputs = []

    def materialize_spy(df):
        outputs.append(materialize(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    mixed = corpus_pipeline.run(spark, corpus_dir).collect()
    input_dtypes = spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
    assert [output.dtypes for output in outputs[:-1]] == [input_dtypes] * 4

    ids_by_stage = [
        set(texts),
        *[{row.doc_id for row in output.collect()} for output in outputs[:-1]],
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(range(200, 240)), {300, 301}, {400}, set()]
    redacted = outputs[3].collect()
    assert len(redacted) == len(ids_by_stage[-1])
    changed = [
        (row.text, row.n_chars) for row in redacted if row.text != texts[row.doc_id]
    ]
    assert changed == [("write to [EMAIL]", 16)]
    assert {row[:-1] for row in mixed} <= set(map(tuple, redacted))
    assert {row["copy"] for row in mixed} == {1, 2}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_output_is_unchanged_above_broadcast_limit(
    spark, corpus_dir, name, stage
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected = stage(spark, docs, corpus_dir).collect()
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        assert_same_rows(stage(spark, docs, corpus_dir), expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus_dir, name, stage):
    assert (
        stage(spark, table(spark, [], FULL_DOCUMENTS_SCHEMA), corpus_dir).collect()
        == []
    )
