"""Substring deduplication with fixed-block anchors.

Each text is split into blocks of half a window, so every window contains one complete block. These
blocks form the anchor index. Every rolling n-gram of the block length probes the index, and each
hit is extended to all full windows that contain it. Extensions that occur more than once are
duplicates, and overlapping ones are merged into maximal spans. Occurrences are counted rather than
joined pairwise, so a passage in a third of all documents costs no more per word than any other.

Documents are hash-partitioned once into chunks of bounded size, and fingerprints into buckets of
bounded size. The two sides exchange packed binary messages, because shuffling one row per word
would take several times the size of the corpus:

    chunk: probe -> bucket: match -> chunk: extend -> bucket: confirm -> chunk: cut

A chunk sends each distinct fingerprint to its bucket once. A probe uses only 30 bits, because a
false positive only adds extensions to check. Those are compared on 96 bits within their bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stampbook.llm.corpus import empty_if_null, hash_bucket
from stampbook.llm.words import (
    Words,
    find_equal_runs,
    list_array,
    sizes_to_offsets,
    rolling_hashes,
    mark_run_starts,
)

CHUNK_BYTES = 4 << 20
CHUNKS_PER_BUCKET = 3
_ROW_BYTES = 16

_MESSAGE_SCHEMA = "receiver bigint, sender bigint, records binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint,"
    " repeats array<struct<start: bigint, end: bigint>>, text string"
)

# A probe is a fingerprint with the _ANCHOR and _SEVERAL flags in its two lowest bits.
_PROBE_DTYPE = np.dtype("<u4")
_ANCHOR, _SEVERAL = 1, 2
_FINGERPRINT_MASK = 0xFFFFFFFC
_START_DTYPE = np.dtype("<u4")
_EXTENSION_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u4"), ("repeated", "?"), ("start", _START_DTYPE)]
)


def remove_repeats(
    docs: DataFrame, window_words: int = 35, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of `window_words` words that occurs more than once.

    All occurrences are removed, including those within one document, and duplicates are detected
    on the original input. Returns `doc_id`, `n_words`, `n_removed`, the maximal `repeats` spans as
    zero-based, end-exclusive word positions, and the remaining `text` joined by single spaces.

    Each input row is a separate document and produces one output row, even with a null or duplicate
    id, so identical rows count as repeats of each other. A null text has no words, and a text
    shorter than a window keeps all its words. Each task holds about `chunk_bytes` of text, plus any
    larger document. Empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    total_bytes = (
        docs.agg(F.sum(F.octet_length(empty_if_null("text")) + _ROW_BYTES)).first()[0]
        or 0
    )
    chunk_count = total_bytes // chunk_bytes + 1
    processor = _ChunkProcessor(
        window_words, bucket_count=chunk_count // CHUNKS_PER_BUCKET + 1
    )

    def group_by_chunk() -> GroupedData:
        """Build an identical plan on each call, so Spark reuses one shuffle for all three reads."""
        texts = docs.select(
            F.col("doc_id").cast("bigint"), empty_if_null("text").alias("text")
        )
        return texts.withColumn(
            "chunk", hash_bucket(chunk_count, "doc_id", "text")
        ).groupBy("chunk")

    def apply_to_chunks(
        responses: DataFrame, step: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = group_by_chunk().cogroup(responses.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda chunk, parcels: step(chunk, parcels), schema
        )

    probes = group_by_chunk().applyInArrow(
        lambda chunk: processor.probe(chunk), _MESSAGE_SCHEMA
    )
    hits = probes.groupBy("receiver").applyInArrow(_match_probes, _MESSAGE_SCHEMA)
    extensions = apply_to_chunks(hits, processor.extend, _MESSAGE_SCHEMA)
    repeats = extensions.groupBy("receiver").applyInArrow(
        _confirm_extensions, _MESSAGE_SCHEMA
    )
    return apply_to_chunks(repeats, processor.cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _ChunkProcessor:
    """The three passes over a chunk. Positions are word offsets across its texts, in fixed order."""

    window: int
    bucket_count: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, chunk: pa.Table) -> pa.Table:
        """Send each distinct rolling block's fingerprint to its bucket, flagging the anchors."""
        words = Words.of(chunk["text"])
        starts, keys = self._block_keys(words, words.hashes())
        text_starts = np.repeat(words.offsets[:-1], words.counts)[starts]
        anchor_keys = keys[(starts - text_starts) % self.block == 0]
        distinct_keys, counts = np.unique(keys, return_counts=True)
        probes = distinct_keys.astype(_PROBE_DTYPE)
        probes[counts > 1] |= _SEVERAL
        probes[np.searchsorted(distinct_keys, anchor_keys)] |= _ANCHOR
        return _pack_messages(chunk["chunk"], distinct_keys >> 32, probes)

    def extend(self, chunk: pa.Table, hits: pa.Table) -> pa.Table:
        """Send the fingerprint of each window that contains a hit to its bucket."""
        words = Words.of(_sort_chunk(chunk)["text"])
        hashes = words.hashes()
        block_starts, keys = self._block_keys(words, hashes)
        buckets, fingerprints = _unpack_messages(hits, _PROBE_DTYPE)
        hit_keys = pa.array(buckets.astype(np.uint64) << 32 | fingerprints)
        is_hit = np.zeros(len(words.values), bool)
        is_hit[block_starts] = pc.is_in(keys, hit_keys).to_numpy(zero_copy_only=False)
        hits_before = sizes_to_offsets(is_hit)
        starts = words.window_starts(self.window)
        starts = starts[
            hits_before[starts + self.window - self.block + 1] > hits_before[starts]
        ]

        high, low = (rolling_hashes(lane, starts, self.window) for lane in hashes)
        extensions = np.zeros(len(starts), _EXTENSION_DTYPE)
        extensions["high"], extensions["low"], extensions["start"] = high, low, starts
        is_first, extensions["repeated"] = _flag_duplicates(high, low)
        # Later occurrences are already known duplicates. Spread them across buckets to avoid skew.
        extensions["high"][~is_first] = extensions["low"][~is_first] = 0
        buckets = (
            np.where(is_first, (low >> 32).astype(np.int64), starts) % self.bucket_count
        )
        order = np.argsort(buckets, kind="stable")
        return _pack_messages(chunk["chunk"], buckets[order], extensions[order])

    def cut(self, chunk: pa.Table, repeats: pa.Table) -> pa.Table:
        """Merge the duplicate windows into maximal spans and remove their words."""
        chunk = _sort_chunk(chunk)
        words = Words.of(chunk["text"])
        _, starts = _unpack_messages(repeats, _START_DTYPE)
        coverage_deltas = np.zeros(len(words.values) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.window] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        remaining_words = words.where(~is_removed)
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - remaining_words.counts,
                "repeats": _mask_to_spans(is_removed, words),
                "text": pc.binary_join(remaining_words.by_text(), " "),
            }
        )

    def _block_keys(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each rolling block's start position and a key packing its bucket and fingerprint."""
        starts = words.window_starts(self.block)
        block_hashes = rolling_hashes(hashes[0], starts, self.block)
        return (
            starts,
            (block_hashes >> 32) % self.bucket_count << 32
            | block_hashes & _FINGERPRINT_MASK,
        )


def _match_probes(parcels: pa.Table) -> pa.Table:
    """Index a bucket's anchors and return the probes matching one that occurs more than once."""
    chunk_ids, probes = _unpack_messages(parcels, _PROBE_DTYPE)
    fingerprints = probes & _FINGERPRINT_MASK
    anchor_index = pc.unique(fingerprints[probes & _ANCHOR > 0])
    anchor_ids = pc.index_in(fingerprints, anchor_index).fill_null(-1).to_numpy()
    matched = np.flatnonzero(anchor_ids >= 0)
    min_occurrences = np.bincount(
        anchor_ids[matched], np.where(probes[matched] & _SEVERAL, 2, 1)
    )
    hits = matched[min_occurrences[anchor_ids[matched]] > 1]
    return _pack_messages(parcels["receiver"], chunk_ids[hits], fingerprints[hits])


def _confirm_extensions(parcels: pa.Table) -> pa.Table:
    """Return the start positions of the extensions that occur more than once."""
    chunk_ids, extensions = _unpack_messages(parcels, _EXTENSION_DTYPE)
    is_repeated = (
        extensions["repeated"]
        | _flag_duplicates(extensions["high"], extensions["low"])[1]
    )
    return _pack_messages(
        parcels["receiver"], chunk_ids[is_repeated], extensions["start"][is_repeated]
    )


def _flag_duplicates(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of each fingerprint's first occurrence and of fingerprints with a duplicate."""
    order = np.lexsort((low, high))
    is_run_start = mark_run_starts(high[order], low[order])
    is_first, has_duplicate = np.empty((2, len(order)), bool)
    is_first[order], has_duplicate[order] = is_run_start, ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    return is_first, has_duplicate


def _mask_to_spans(mask: np.ndarray, words: Words) -> pa.ListArray:
    """Return the maximal spans of words selected by `mask` in each text."""
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    bounds = np.append(np.flatnonzero(mark_run_starts(mask, text_indices)), len(mask))
    is_selected = mask[bounds[:-1]]
    starts = bounds[:-1][is_selected]
    ends = bounds[1:][is_selected]
    text_starts = words.offsets[text_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return list_array(np.searchsorted(starts, words.offsets), spans)


def _sort_chunk(chunk: pa.Table) -> pa.Table:
    """Sort a chunk deterministically, since row order can differ between reads of a shuffle."""
    return chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _pack_messages(
    sender: pa.ChunkedArray, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack one message per run of equal `receivers`. All values of `sender` must be the same.

    Records are byte-transposed: all first bytes, then all second bytes, and so on. This makes the
    high bytes of ascending numbers contiguous, so they compress well in the shuffle.
    """
    runs = find_equal_runs(receivers)
    byte_planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    return pa.table(
        {
            "receiver": pa.array(
                [int(receivers[run.start]) for run in runs], pa.int64()
            ),
            "sender": pa.repeat(sender[0], len(runs)),
            "records": pa.array(
                [byte_planes[:, run].copy().tobytes() for run in runs], pa.binary()
            ),
        }
    )


def _unpack_messages(
    parcels: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the messages in `parcels`, returning each record's sender and the records."""
    payloads = [b"", *parcels["records"].to_pylist()]
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in payloads
    ]
    counts = np.array([plane.shape[1] for plane in byte_planes[1:]], np.int64)
    senders = np.repeat(parcels["sender"].to_numpy(), counts)
    return senders, np.hstack(byte_planes).T.ravel().view(dtype)
