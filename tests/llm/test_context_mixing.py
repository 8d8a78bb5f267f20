"""Tests for the context-mixing language model and its unigram baseline."""

import math
import pickle
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stampbook.llm import bit_mixer
from stampbook.llm.bit_mixer import MixerSettings
from stampbook.llm.context_mixing import train_context_mixer
from stampbook.llm.queries import language_model_scores
from stampbook.llm.unigrams import with_unigram_scores
from stampbook.operators.joins import BROADCAST_BYTES_SETTING
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text, table
from tests.tables import session_settings

SMALL_SETTINGS = MixerSettings(orders=(0, 1, 2, 4), stride=16)
SENTENCES = [
    "the quick brown fox",
    "jumps over",
    "a lazy dog",
    "où est la plume",
    "and so on.",
]


def generate_prose(rng, count):
    return " ".join(rng.choices(SENTENCES, k=count))


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    return table(
        spark, [(1, None), (1, ""), *[(n, generate_prose(rng, 30)) for n in range(60)]]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_context_mixer(training, SMALL_SETTINGS)


def bits_of(model, texts):
    initial_state = [model.slots.common.value], model.weights, model.refining_map
    return bit_mixer.compute_text_bits(model.settings, *initial_state, pa.array(texts))


def get_mixer_inputs(model, grams):
    """Return the mixer's input log-odds with shape (n-gram, nibble, predictor, bit)."""
    predictions = bit_mixer.lookup_gram_predictions(
        model.settings, [model.slots.common.value], grams
    )
    return predictions[..., None].view(np.int8) / 12


def get_broadcast_slots(model):
    index, cells = model.slots.common.value
    return dict(zip(index, cells.tolist()))


def encode_sequentially(model, text):
    """Return the text's code length in bits using a sequential reference implementation."""
    settings = model.settings
    weights = model.weights.copy()
    map_counts = model.refining_map * settings.map_memory
    data = b"\xff" * 7 + text.encode() + b"\xff"
    total_bits = 0.0
    for start in range(7, len(data), settings.stride):
        gradient = np.zeros_like(weights)
        batch_counts = np.zeros_like(map_counts)
        for pos in range(start, min(start + settings.stride, len(data))):
            (predicted,) = get_mixer_inputs(
                model, np.frombuffer(data[pos - 7 : pos + 1], "<u8")
            )
            weight_set = 2 if data[pos - 1] > 127 else int(chr(data[pos - 1]).isalpha())
            for nibble, bit in np.ndindex(2, 4):
                inputs = predicted[nibble, :, bit]
                logit = weights[nibble, weight_set] @ inputs
                bucket = 48 + max(-48, min(48, round(4 * logit)))
                total_bits -= math.log2(
                    map_counts[bucket] / (map_counts[bucket] + map_counts[96 - bucket])
                )
                batch_counts[bucket] += 1
                gradient[nibble, weight_set] += inputs / (1 + math.exp(logit))
        map_counts = map_counts + batch_counts
        update = settings.learning_rate * gradient
        weights += update.clip(-settings.max_update, settings.max_update)
    return total_bits


def test_scores_match_sequential_coder(model):
    texts = [
        "",
        "x",
        "a" * 15,
        "b" * 16,
        generate_prose(random.Random(2), 12),
        "Zwölf Boxkämpfer 😀 " * 9,
    ]
    assert bits_of(model, texts) == pytest.approx(
        [encode_sequentially(model, t) for t in texts], rel=2e-3
    )


def test_next_byte_probabilities_sum_to_one(model):
    grams = np.frombuffer(
        b"".join(b"the qui" + bytes([byte]) for byte in range(256)), "<u8"
    )
    logits = np.einsum(
        "hk,bhki->bhi", model.weights[:, 1], get_mixer_inputs(model, grams)
    )
    probs = model.refining_map[48 + np.rint(4 * logits).clip(-48, 48).astype(int)].prod(
        axis=(1, 2)
    )
    assert probs.sum() == pytest.approx(1) and probs.argmax() == ord("c")


def test_bits_per_byte_is_low_in_domain_and_handles_edge_cases(spark, model):
    rng = random.Random(3)
    in_domain = generate_prose(rng, 40)
    shuffled = "".join(rng.sample(in_domain, len(in_domain)))
    rows = list(
        enumerate([in_domain, shuffled, None, "", in_domain, generate_prose(rng, 5000)])
    )
    scores = dict(
        model.with_bits(table(spark, rows)).select("doc_id", "bits_per_byte").collect()
    )
    assert scores[0] < 0.4 and scores[1] > 4 and scores[5] < 0.4
    assert scores[2] == scores[3] > 0 and scores[0] == scores[4]


def test_online_learning_reduces_bits_on_out_of_domain_text(model):
    frozen = replace(
        model, settings=replace(SMALL_SETTINGS, learning_rate=0, map_memory=1e12)
    )
    out_of_domain = [generate_text(random.Random(4), 1000)]
    assert bits_of(model, out_of_domain) < 0.9 * bits_of(frozen, out_of_domain)


def test_training_is_independent_of_partitioning(training, model):
    retrained = train_context_mixer(training.repartition(5), SMALL_SETTINGS)
    assert get_broadcast_slots(retrained) == get_broadcast_slots(model)
    assert (retrained.weights == model.weights).all()


def test_unseen_contexts_do_not_collide_in_large_corpus(spark):
    rng = random.Random(6)
    # Synthetic random letters produce more contexts than prose of the same length.
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5000)) for _ in range(30)
    ]
    large_model = train_context_mixer(table(spark, list(enumerate(texts))))
    assert not get_mixer_inputs(
        large_model, np.frombuffer(texts[0].upper().encode(), "<u8")
    ).any()
    assert len(large_model.slots.common.value[0]) > 500_000


def test_predictions_match_exact_context_counts(spark):
    text = generate_text(random.Random(7), 200) + " é\0\0\0😀"
    orders = (0, 1, 5, 7)
    mixer = train_context_mixer(table(spark, [(1, text)]), MixerSettings(orders))
    data = b"\xff" * 7 + text.encode() + b"\xff"
    grams = [data[pos : pos + 8] for pos in range(len(data) - 7)]
    observations = [
        (gram[7 - order : 7], bit, gram[7] >> (7 - bit))
        for gram in grams
        for nibble in (range(4), range(4, 8))
        for order in orders
        for bit in nibble
    ]
    counts = Counter(observations)
    odds = [
        (counts[c, bit, v] + 0.4) / (counts[c, bit, v ^ 1] + 0.4)
        for c, bit, v in observations
    ]
    actual = get_mixer_inputs(mixer, np.frombuffer(b"".join(grams), "<u8"))
    assert (actual.ravel() == np.rint(12 * np.log(odds)) / 12).all()


@pytest.mark.parametrize("limit", [-1, 20_000])
def test_scores_are_independent_of_broadcast_limit(spark, large_scale, training, limit):
    rng = random.Random(8)
    texts = [
        None,
        "",
        "né 😀",
        generate_text(rng, 50),
        *[generate_prose(rng, 20)] * 9,
        generate_prose(rng, 900),
    ]
    docs = table(spark, [(n % 3 or None, text) for n, text in enumerate(texts)])
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(1 << 20)}):
        broadcast_model = train_context_mixer(training, SMALL_SETTINGS)
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        split_model = train_context_mixer(training, SMALL_SETTINGS)
        assert_same_rows(
            split_model.with_bits(docs), broadcast_model.with_bits(docs).collect()
        )
    broadcast_count = len(get_broadcast_slots(split_model))
    assert broadcast_model.slots.rare is None and (broadcast_count > 0) == (limit > 0)
    assert broadcast_count * bit_mixer.ENTRY_DTYPE.itemsize <= max(limit, 0)
    assert broadcast_count + split_model.slots.rare.count() == len(
        get_broadcast_slots(broadcast_model)
    )
    assert (split_model.weights == broadcast_model.weights).all()


def test_broadcast_deduplicates_identical_slot_predictions(spark):
    # Synthetic random letters produce many contexts that occur only once.
    text = "".join(random.Random(9).choices("abcdefghijklmnopqrstuvwxyz", k=5000))
    docs, limit = table(spark, [(1, text)]), 1 << 20
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        broadcast_model = train_context_mixer(docs)
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(limit // 8)}):
        split_model = train_context_mixer(docs)
    assert (
        broadcast_model.slots.rare is None
        and 64 * len(get_broadcast_slots(broadcast_model)) > limit
    )
    assert len(pickle.dumps(broadcast_model.slots.common.value)) <= limit
    assert (
        get_broadcast_slots(split_model)
        and len(pickle.dumps(split_model.slots.common.value)) <= limit // 8
    )


def test_untrained_model_uses_eight_bits_per_byte(spark):
    untrained = train_context_mixer(table(spark, []), SMALL_SETTINGS)
    assert bits_of(untrained, ["", "né"]).tolist() == [8, 32]


def compute_unigram_scores(texts, training_texts):
    def tokenize(text):
        return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    for tokens in map(tokenize, texts):
        log_probs = [
            math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
            for t in tokens
        ]
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), sum(log_probs)


@pytest.mark.parametrize("common_words, trained", [(5, 30), (1000, 30), (5, 0)])
def test_unigram_scores_are_exact_for_any_broadcast_size(spark, common_words, trained):
    rng = random.Random(5)
    texts = [
        None,
        "",
        "The THE the É é",
        "</s> <end>",
        "x" * 100,
        "x" * 100,
        "a\u00a0b\x0bc",
    ]
    texts += [generate_text(rng, count, 300) for count in [*range(40), 30_000]]
    rows = [(None if n % 9 == 0 else n // 2, text) for n, text in enumerate(texts)]
    docs = table(spark, rows)
    training = table(spark, rows[:trained])
    actual = with_unigram_scores(
        docs, training, F.col("doc_id"), common_words=common_words
    )
    expected = zip(rows, compute_unigram_scores(texts, texts[:trained]))
    assert_same_rows(actual, [(row[0], *scores) for row, scores in expected])


def test_language_model_scores_on_sample_corpus(spark, sample_dir):
    docs = sorted(spark.read.parquet(f"{sample_dir}/documents.parquet").collect())
    actual = sorted(language_model_scores(spark, sample_dir).collect())
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 7 == 2 for doc in docs]
    training = [doc.text for doc, is_held_out in zip(docs, held_out) if not is_held_out]
    expected = zip(
        docs, held_out, compute_unigram_scores([doc.text for doc in docs], training)
    )
    assert_same_rows(
        [row[:6] for row in actual], [(d.doc_id, h, *s) for d, h, s in expected]
    )
    assert all(row.score < 0 for row in actual)
    assert np.median([row.bits_per_byte for row in actual if row.held_out]) < 2.6
