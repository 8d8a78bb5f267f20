"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Spark computes the document frequency of each hashed n-gram in the toxic and clean classes. The
discriminative n-grams become features, each multiplied by its log-count ratio, and a logistic
regression is fitted on them. Both steps use every labelled row. See Wang and Manning, "Baselines
and bigrams", 2012. Features use log-scaled, length-normalized counts rather than binary presence,
so that incidental matches in a long clean text do not cause a false positive.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from stampbook.llm.corpus import fetch_texts, to_valid_utf8
from stampbook.llm.words import block_slices, list_array, mark_run_starts
from stampbook.operators.joins import Lookup
from stampbook.storage import materialize, materialize_with_metrics

TOXICITY_THRESHOLD = 0.7

_SLOT_BITS = 22
_BLOCK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Map non-alphanumeric ASCII bytes to spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

# Counts are normalized to _USUAL_LENGTH characters. _EXTRA_LENGTH is added to each text's length.
_USUAL_LENGTH, _EXTRA_LENGTH = 1500, 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings: n-gram `lengths`, feature selection thresholds and the L2 `penalty`.

    A feature needs an absolute log-count ratio of at least `min_ratio` and a likelihood-ratio
    (G-test) statistic of at least `min_evidence`, whose default corresponds to p = 0.001. To bound
    the model size, only the `max_features` with the highest statistic are kept.
    """

    lengths: tuple[int, ...] = (3, 4, 5, 6)
    min_ratio: float = 0.5
    min_evidence: float = 10.8
    max_features: int = 1 << 15
    penalty: float = 1.0


@dataclass(frozen=True)
class NgramFeatures:
    """The hash `slots` selected as features, and their log-count `ratios`."""

    lengths: tuple[int, ...]
    slots: np.ndarray
    ratios: np.ndarray

    def of(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's slice and its sorted sparse entries as rows, features and values."""
        slot_to_feature = np.full(1 << _SLOT_BITS, -1, np.int32)
        slot_to_feature[self.slots] = np.arange(len(self.slots))
        is_feature = slot_to_feature >= 0
        for block in block_slices(texts, _BLOCK_BYTES):
            entries = []
            for rows, slots, is_within_text in _hash_ngrams(texts[block], self.lengths):
                matched = np.flatnonzero(is_feature.take(slots) & is_within_text)
                entries.append(
                    rows[matched] << _SLOT_BITS | slot_to_feature[slots[matched]]
                )
            entries, counts = np.unique(np.concatenate(entries), return_counts=True)
            rows, features = np.divmod(entries, 1 << _SLOT_BITS)
            scale = _USUAL_LENGTH / (
                pc.utf8_length(texts[block]).to_numpy() + _EXTRA_LENGTH
            )
            yield block, rows, features, np.log1p(counts * scale[rows]) * self.ratios[
                features
            ]


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the full `text`. Null or empty text has no features."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.intercept)
            for block, rows, features, values in self.features.of(texts):
                logits[block] += np.bincount(
                    rows, values * self.weights[features], len(logits[block])
                )
            return pa.array(0.5 + 0.5 * np.tanh(logits / 2))

        return toxicity(to_valid_utf8(text))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Null labels and ids are ignored, and an id with several labels takes the highest. A null text
    is treated as empty, and documents are not deduplicated. If either class is missing or no n-gram
    is selected, the model always predicts the smoothed toxic class prior, which is 0.5 for no rows.
    """
    labels_by_id = labels.where(F.col("toxic").isin(0, 1)).groupBy(
        F.col("doc_id").cast("bigint")
    )
    lookup = Lookup.store(
        labels_by_id.agg(F.max("toxic").cast("int")).toDF("id", "label"), ["id"]
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), to_valid_utf8("text").alias("text")
    )
    labelled_docs, counts = materialize_with_metrics(
        fetch_texts(texts, lookup).drop("id"), all=F.count("*"), toxic=F.sum("label")
    )
    toxic_count = counts["toxic"] or 0
    clean_count = counts["all"] - (counts["toxic"] or 0)
    features = _select_ngram_features(labelled_docs, settings)
    if not len(features.slots):
        return ToxicityModel(
            features, np.empty(0), np.log((toxic_count + 1) / (clean_count + 1))
        )

    # Disable standardization, which would undo the scaling by log-count ratios.
    estimator = LogisticRegression(
        regParam=settings.penalty / counts["all"], standardization=False, tol=1e-4
    )
    model = estimator.fit(materialize(_build_feature_vectors(labelled_docs, features)))
    return ToxicityModel(features, model.coefficients.toArray(), model.intercept)


def _select_ngram_features(
    labelled_docs: DataFrame, settings: ToxicitySettings
) -> NgramFeatures:
    counts, totals = materialize_with_metrics(
        _count_docs_by_class(labelled_docs, settings.lengths),
        clean=F.sum("clean"),
        toxic=F.sum("toxic"),
    )
    if not (totals["clean"] and totals["toxic"]):
        return NgramFeatures(settings.lengths, np.empty(0, np.int64), np.empty(0))
    class_fractions = {
        label: total / sum(totals.values()) for label, total in totals.items()
    }

    def smoothed_log_count(label: str) -> Column:
        return F.log(F.col(label) / class_fractions[label] + 2)

    def g_test_term(label: str) -> Column:
        expected = (F.col("clean") + F.col("toxic")) * class_fractions[label]
        return 2 * F.col(label) * F.log(F.greatest(label, F.lit(1)) / expected)

    ratio = smoothed_log_count("toxic") - smoothed_log_count("clean")
    g_stat = g_test_term("toxic") + g_test_term("clean")
    selected = (
        counts.where(
            (F.abs(ratio) >= settings.min_ratio) & (g_stat >= settings.min_evidence)
        )
        .orderBy(g_stat.desc(), "slot")
        .limit(settings.max_features)
        .select("slot", ratio)
        .toArrow()
    )
    return NgramFeatures(
        settings.lengths, selected[0].to_numpy(), selected[1].to_numpy()
    )


def _count_docs_by_class(
    labelled_docs: DataFrame, lengths: tuple[int, ...]
) -> DataFrame:
    """Count the `clean` and `toxic` documents that contain each hash `slot`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 << _SLOT_BITS, np.int64)
        blocks = (
            b[rows] for b in batches for rows in block_slices(b["text"], _BLOCK_BYTES)
        )
        for block in blocks:
            ngrams = _hash_ngrams(block["text"], lengths)
            pairs = [
                (row << _SLOT_BITS | slot)[is_within_text]
                for row, slot, is_within_text in ngrams
            ]
            pairs = np.sort(np.concatenate(pairs))
            pairs = pairs[mark_run_starts(pairs)]
            label = block["label"].to_numpy()[pairs >> _SLOT_BITS]
            np.add.at(totals, (pairs & (1 << _SLOT_BITS) - 1) << 1 | label, 1)
        clean, toxic = totals.reshape(-1, 2).T
        used_slots = np.flatnonzero(clean | toxic)
        yield pa.record_batch(
            {"slot": used_slots, "clean": clean[used_slots], "toxic": toxic[used_slots]}
        )

    return (
        labelled_docs.mapInArrow(
            count_partition, "slot bigint, clean bigint, toxic bigint"
        )
        .repartition("slot")
        .groupBy("slot")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )


def _build_feature_vectors(
    labelled_docs: DataFrame, features: NgramFeatures
) -> DataFrame:
    fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows, indices, values in features.of(batch["text"]):
                labels = batch["label"][block]
                offsets = np.searchsorted(rows, np.arange(len(labels) + 1))
                sparse_arrays = [
                    np.zeros(len(labels), np.int8),
                    np.full(len(labels), len(features.slots), np.int32),
                    list_array(offsets, indices).cast(fields[2].type),
                    list_array(offsets, values).cast(fields[3].type),
                ]
                vectors = pa.StructArray.from_arrays(sparse_arrays, fields=fields)
                yield pa.record_batch({"label": labels, "features": vectors})

    schema = StructType().add("label", IntegerType()).add("features", VectorUDT())
    return labelled_docs.mapInArrow(vectorize_partition, schema)


def _hash_ngrams(
    texts: pa.Array, lengths: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length, yield every n-gram's row, hash slot and whether it lies within one text."""
    lowercased = pc.utf8_lower(texts)
    joined = b" " + b"  ".join(lowercased.cast(pa.binary()).to_pylist()) + b" "
    code_points = np.frombuffer(
        joined.translate(_BYTE_NORMALIZATION_TABLE).decode().encode("utf-32-le"), "<u4"
    )
    rows = np.repeat(np.arange(len(texts)), pc.utf8_length(lowercased).to_numpy() + 2)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, max(lengths) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length in lengths:
            start_rows = rows[: len(hashes)]
            yield start_rows, (hashes >> (64 - _SLOT_BITS)).view(
                np.int64
            ), start_rows == rows[length - 1 :]
