"""PII detection by gradient boosting over candidate spans.

Emails, IP addresses, card numbers and phone numbers in strict formats are always detected, as base
spans. In addition, high-recall patterns generate overlapping candidates, boosted trees score each
by its format and context, and the most probable ones above their kind's calibrated threshold are
selected. Each text is processed within its input partition, so detection needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.llm.boosting import BoostedTrees, fit_trees
from stampbook.llm.corpus import bounded_sample, to_valid_utf8
from stampbook.llm.pii_candidates import (
    FEATURE_COUNT,
    KINDS,
    TRIGGER_PATTERN,
    Span,
    extract_features,
    find_spans,
)
from stampbook.llm.words import block_slices, iter_text_blocks
from stampbook.storage import materialize

_DETECTIONS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, probability: double, is_base: boolean>>"
_DETECTIONS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
            "is_base": pa.bool_(),
        }
    )
)
Detection = tuple[str, int, int, float, bool]

_EXAMPLE_SCHEMA = "text_hash bigint, kind string, features binary, label boolean"
_CALIBRATION_FOLDS = 4

# Cost of a missed span relative to an unnecessary redaction.
_FALSE_NEGATIVE_COST = 2
_THRESHOLDS = np.linspace(0.05, 0.95, 19)


@dataclass(frozen=True)
class PiiModel:
    """Calibrated boosted trees with a probability threshold for each kind of PII."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return the PII spans in the full `text`, sorted by start and kind. Null text has none.

        Each span has a `kind`, a `start` and exclusive `end` in code points, a `probability`, and
        `is_base` if it matches a strict format. Spans the classifier adds never overlap each other.
        """

        @F.arrow_udf(_DETECTIONS_SCHEMA)
        def personal_spans(texts: pa.Array) -> pa.Array:
            spans_by_row = dict(self._scan(texts))
            return pa.array(
                [spans_by_row.get(row, ()) for row in range(len(texts))],
                _DETECTIONS_ARROW_TYPE,
            )

        return personal_spans(to_valid_utf8(text))

    def redacted(self, text: Column) -> Column:
        """Replace each run of overlapping spans in `text` with a placeholder such as `[EMAIL]`.

        Null texts and texts without spans are returned unchanged.
        """

        @F.arrow_udf("string")
        def redactions(texts: pa.Array) -> pa.Array:
            redacted_by_row = {
                row: _redact(texts[row].as_py(), spans)
                for row, spans in self._scan(texts)
            }
            return pa.array(
                [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
            )

        return F.coalesce(redactions(to_valid_utf8(text)), text)

    def _scan(self, texts: pa.Array) -> Iterator[tuple[int, list[Detection]]]:
        """Yield the row index and detected spans of each text that contains PII."""
        for block in block_slices(texts):
            trigger_indices = pc.indices_nonzero(
                pc.match_substring_regex(texts[block], TRIGGER_PATTERN)
            )
            row_spans, features = [], bytearray()
            for row in (block.start + index for index in trigger_indices.to_pylist()):
                text = texts[row].as_py()
                base_spans, candidates = find_spans(text)
                row_spans.append((row, base_spans, candidates))
                features += b"".join(
                    bytes(extract_features(text, span)) for span in candidates
                )
            probabilities = iter(
                self.trees.probabilities(_to_feature_matrix(features)).tolist()
            )
            for row, base_spans, candidates in row_spans:
                scored = zip(islice(probabilities, len(candidates)), candidates)
                if spans := self._select(base_spans, list(scored)):
                    yield row, spans

    def _select(
        self, base_spans: list[Span], scored: list[tuple[float, Span]]
    ) -> list[Detection]:
        """Return the base spans, plus candidates that add coverage, picked greedily by score."""
        above_threshold = [
            (p, span) for p, span in scored if p >= self.thresholds[span.kind]
        ]
        base_offsets = {
            offset for span in base_spans for offset in range(span.start, span.end)
        }
        detections = [(*span, 1.0, True) for span in base_spans]
        selected_offsets = set()
        for probability, span in sorted(above_threshold, reverse=True):
            offsets = range(span.start, span.end)
            if selected_offsets.isdisjoint(offsets) and not base_offsets.issuperset(
                offsets
            ):
                selected_offsets.update(offsets)
                detections.append((*span, probability, False))
        return sorted(
            detections, key=lambda span: (span[1], KINDS.index(span[0]), span[2])
        )


def train_pii_model(annotated: DataFrame, max_candidates: int = 50_000) -> PiiModel:
    """Train a model on rows of `text` and annotated `spans`, each with `kind`, `start` and `end`.

    A candidate is labelled positive if it equals an annotated span. The trees are fitted on a
    sample of at most `max_candidates`, with a quarter of its texts held out for calibration. Null
    texts and spans are treated as empty. For a kind with no positive examples in the calibration
    set, only base spans are detected.
    """
    texts = annotated.select(
        to_valid_utf8("text").alias("text"), "spans", F.xxhash64("text")
    )
    examples = materialize(texts.mapInArrow(_label_candidates, _EXAMPLE_SCHEMA))
    sample = bounded_sample(examples, max_candidates).toArrow()
    features = _to_feature_matrix(b"".join(sample["features"].to_pylist()))
    labels = sample["label"].to_numpy()
    kinds = sample["kind"].to_numpy()
    held_out = sample["text_hash"].to_numpy() % _CALIBRATION_FOLDS == 0

    trees = fit_trees(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probabilities = trees.probabilities(features)
    kind_masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: _select_threshold(probabilities[mask], labels[mask])
        for kind, mask in kind_masks.items()
    }
    return PiiModel(trees, thresholds)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        rows = []
        for text, spans, text_hash in zip(
            *(column.to_pylist() for column in block.columns)
        ):
            true_spans = {
                Span(span["kind"], span["start"], span["end"]) for span in spans or ()
            }
            for span in find_spans(text)[1]:
                rows.append(
                    (
                        text_hash,
                        span.kind,
                        bytes(extract_features(text, span)),
                        span in true_spans,
                    )
                )
        if rows:
            columns = [pa.array(column) for column in zip(*rows)]
            yield pa.record_batch(
                columns, names=["text_hash", "kind", "features", "label"]
            )


def _select_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold with the lowest misclassification cost, using the middle one on ties."""
    if not labels.any():
        return np.inf
    predicted = probabilities >= _THRESHOLDS[:, None]
    costs = (_FALSE_NEGATIVE_COST * (labels & ~predicted) + (predicted & ~labels)).sum(
        axis=1
    )
    best_thresholds = _THRESHOLDS[costs == costs.min()]
    return float(best_thresholds[len(best_thresholds) // 2])


def _to_feature_matrix(features: bytes | bytearray) -> np.ndarray:
    return np.frombuffer(features, np.uint8).reshape(-1, FEATURE_COUNT)


def _redact(text: str, spans: list[Detection]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
