"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stampbook.llm.boosting import fit_trees
from stampbook.llm.pii import train_pii_model
from stampbook.llm.pii_examples import ANNOTATED_SCHEMA, generate_synthetic_examples
from stampbook.llm.queries import personal_data
from tests.llm.corpora import generate_text, sha256, table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    passes_luhn = (
        sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10
        == 0
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    checks = {
        "card": 14 <= len(digits) <= 19 and passes_luhn,
        "phone": 10 <= len(digits) <= 15,
    }
    return checks.get(kind, True)


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def corpus(spark, seed):
    rng = random.Random(seed)
    return table(
        spark, [(None, None), *[(n, generate_text(rng, 50)) for n in range(40)]]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_examples(corpus(spark, 1)))


def apply_to_texts(spark, column_fn, texts):
    rows = (
        table(spark, list(enumerate(texts)))
        .select("doc_id", column_fn(F.col("text")))
        .collect()
    )
    return [row[1] for row in sorted(rows)]


def test_base_spans_match_reference_patterns(spark, model):
    rng = random.Random(2)
    fragments = [
        *"0129.. -+@(a_é😀\n",
        "255",
        "256",
        "1.2.",
        "a@b.c",
        "4111 1111",
        "+44 20 7946",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "4111111111111111",
        "00000255.0.0.01",
    ]
    actual = apply_to_texts(spark, model.spans, texts)
    assert [[s[:3] for s in spans if s.is_base] for spans in actual] == list(
        map(base_spans, texts)
    )
    assert {span[0] for text in texts for span in base_spans(text)} == set(
        REFERENCE_PATTERNS
    )


def test_classifier_adds_spans_and_ignores_non_pii_numbers(spark, model):
    cases = {
        "write to jo [at] mail [dot] example today": "write to [EMAIL] today",
        "ring (202) 555-0143 now": "ring [PHONE] now",
        "then 4111111111111112 was typed": "then [CARD] was typed",
        "ssn 000-12-3456.": "ssn [NATIONAL_ID].",
        "pay GB82WEST12345698765432 soon": "pay [IBAN] soon",
        "é jo@mail.example and 192.0.2.7\n+1 (202) 555-0143": "é [EMAIL] and [IP]\n[PHONE]",
        "tel 2025550143": "tel [PHONE]",
    }
    non_pii = [
        None,
        "",
        "order 4111111111111112",
        "on 2024-03-15 at 12:30:45",
        "it is 2025550143",
    ]
    assert apply_to_texts(spark, model.redacted, [*cases, *non_pii]) == [
        *cases.values(),
        *non_pii,
    ]


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out = generate_synthetic_examples(corpus(spark, 3), 1500)
    rows = held_out.withColumn("found", model.spans(F.col("text"))).collect()
    recall_hits = [
        tuple(s) in [f[:3] for f in row.found] for row in rows for s in row.spans
    ]
    precision_hits = [
        f[:3] in map(tuple, row.spans)
        for row in rows
        for f in row.found
        if not f.is_base
    ]
    assert (
        np.mean(recall_hits) > 0.95
        and np.mean(precision_hits) > 0.95
        and len(precision_hits) > 300
    )


def test_long_runs_are_fully_scanned_in_linear_time(spark, model):
    runs = ["a" * 300_000 + " 1", "1" * 300_000, "1." * 150_000, "a@" * 50_000]
    runs.append("+1" + " " * 300_000)
    actual = apply_to_texts(
        spark, model.spans, [f"{run} x jo@mail.example" for run in runs]
    )
    assert [spans[-1][:2] for spans in actual] == [
        ("email", len(run) + 3) for run in runs
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("12345678", None)]])
def test_untrained_model_detects_only_base_spans(spark, rows):
    untrained = train_pii_model(table(spark, rows, ANNOTATED_SCHEMA))
    (redacted,) = apply_to_texts(spark, untrained.redacted, ["a@b.c (202) 555-0143"])
    assert redacted == "[EMAIL] (202) 555-0143"


def test_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 32, (9000, 4), np.uint8)
    labels = rng.random(9000) < np.where(
        (features[:, 0] > 9) ^ (features[:, 1] > 20), 0.8, 0.1
    )
    trees = fit_trees(features[:3000], labels[:3000], trees=20, depth=2)
    probs = trees.calibrated(features[3000:6000], labels[3000:6000]).probabilities(
        features[6000:]
    )
    for mask in (probs > 0.5, probs <= 0.5):
        assert probs[mask].mean() == pytest.approx(labels[6000:][mask].mean(), abs=0.04)
    assert labels[6000:][probs > 0.5].mean() > 0.75


def test_personal_data_on_sample_corpus(spark, sample_dir):
    docs = sorted(spark.read.parquet(f"{sample_dir}/documents.parquet").collect())
    for doc, row in zip(
        docs, sorted(personal_data(spark, sample_dir).collect()), strict=True
    ):
        spans = base_spans(doc.text)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert row[:6] == (doc.doc_id, *counts, sha256(",".join(formatted_spans)))
        assert set(formatted_spans) <= set(row.spans.split(","))
