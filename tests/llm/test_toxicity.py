"""Tests for the toxicity classifier. The insults and surrounding text are synthetic."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stampbook.llm.queries import toxicity_scores
from stampbook.llm.toxicity import ToxicitySettings, train_toxicity_model
from tests.llm.corpora import generate_text, table

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["nitwit", "numpty", "wülstling"]


def generate_document(rng, is_toxic, num_sentences=4):
    insults = (
        rng.choices(INSULTS, k=num_sentences) if is_toxic else [""] * num_sentences
    )
    return " ".join(f"{generate_text(rng, 20)} {insult}" for insult in insults)


def score_texts(spark, model, texts):
    scored_df = table(spark, list(enumerate(texts))).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_classifies_unseen_texts_and_handles_edge_cases(spark, large_scale):
    rng = random.Random(1)
    docs = [(n, generate_document(rng, n % 5 == 0)) for n in range(300)]
    docs += [docs[0], (None, "nitwit"), (300, None), (301, "")]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels += [(0, 0), (1, None), (None, 1), (2, 7), (300, 0), (301, 0), (999, 1)]
    model = train_toxicity_model(
        table(spark, docs), table(spark, labels, LABELS_SCHEMA)
    )
    toxic = [
        generate_document(rng, True),
        generate_document(rng, True, 3000),
        "WÜLSTLING!!",
        "you, Numpty.",
    ]
    clean = [
        generate_document(rng, False),
        generate_document(rng, False, 3000),
        None,
        "",
        "a",
        "nit",
        "wit",
    ]
    scores = score_texts(spark, model, toxic + clean)
    assert [score >= 0.7 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert scores[6] == scores[7] and all(0 <= score <= 1 for score in scores)
    assert score_texts(spark, model, toxic[::-1]) == scores[3::-1]


def test_features_are_densities_times_log_count_ratios(spark):
    docs = table(spark, [(n, "x" if n < 30 else "y") for n in range(120)])
    labels = table(spark, [(n, int(n < 30)) for n in range(120)], LABELS_SCHEMA)
    model = train_toxicity_model(docs, labels, ToxicitySettings(lengths=(3,)))
    assert sorted(model.features.ratios) == pytest.approx([-math.log(61), math.log(61)])
    ((_, row_indices, _, values),) = model.features.of(pa.array(["z", "x x"]))
    assert row_indices.tolist() == [1]
    assert values[0] == pytest.approx(math.log1p(2 * 1500 / 103) * math.log(61))


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, share):
    docs = table(spark, [(1, "some text"), (2, "more text")])
    model = train_toxicity_model(docs, table(spark, labels, LABELS_SCHEMA))
    assert score_texts(spark, model, ["anything", None]) == pytest.approx(
        [share, share]
    )


def test_held_out_accuracy_on_sample_corpus(spark, large_sample_dir):
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, large_sample_dir)
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert (
        len(rows) == spark.read.parquet(f"{large_sample_dir}/documents.parquet").count()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic == 1]) > 0.85
    assert np.mean([row.predicted for row in held_out if row.toxic == 0]) < 0.01
