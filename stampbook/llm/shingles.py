"""Executor-side shingling, MinHash sketching and similarity comparison of bounded groups."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stampbook.llm.words import (
    Words,
    list_array,
    sizes_to_offsets,
    ranges,
    rolling_hashes,
    mark_run_starts,
    splitmix64,
    iter_text_blocks,
)

# Number of MinHash values per sketch. The sketch stores one byte for each.
SKETCH_TOKENS = 128
SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, sketch binary, roots array<bigint>"
LINK_SCHEMA = "a bigint, b bigint"

_PERMUTATIONS = splitmix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)) | 1
_SETS_PER_BATCH = 64
_LEAVES_PER_BATCH = 512

# A shingle is frequent if it occurs in more than 1/N of the sets. This bounds the dense matrix size.
_FREQUENT_SHINGLE_DIVISOR = 16


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles as sorted 64-bit hashes. Set `i` starts at `offsets[i]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "ShingleSets":
        """Build shingle sets. A text with at least one but under `width` words is one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        widths = np.repeat(np.minimum(words.counts, width), counts)
        values = rolling_hashes(
            words.hashes()[0], ranges(words.offsets[:-1], counts), widths
        )
        offsets = sizes_to_offsets(counts)
        for shingles in np.split(values, offsets[1:-1]):
            shingles.sort()
        is_first = mark_run_starts(values, np.repeat(np.arange(len(counts)), counts))
        return cls(values[is_first], sizes_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def intersections(self) -> Callable[[int], np.ndarray]:
        """Return a function that computes one set's exact intersection size with every set.

        Frequent shingles are columns of a dense matrix, and the rest use an inverted index.
        """
        set_count = len(self.sizes)
        set_ids = np.repeat(np.arange(set_count), self.sizes)
        _, shingle_ids, doc_freqs = np.unique(
            self.values, return_inverse=True, return_counts=True
        )
        is_frequent = doc_freqs > set_count // _FREQUENT_SHINGLE_DIVISOR + 1
        exact_dtype = np.float32 if self.sizes.max() < 1 << 24 else np.float64
        matrix = np.zeros((set_count, is_frequent.sum()), exact_dtype)
        in_matrix = is_frequent[shingle_ids]
        matrix[
            set_ids[in_matrix], sizes_to_offsets(is_frequent)[shingle_ids[in_matrix]]
        ] = 1
        postings = set_ids[np.argsort(shingle_ids)]
        starts = sizes_to_offsets(doc_freqs)

        def count_shared(row: int) -> np.ndarray:
            row_shingles = shingle_ids[self.offsets[row] : self.offsets[row + 1]]
            rare = row_shingles[~is_frequent[row_shingles]]
            rare_counts = np.bincount(
                postings[ranges(starts[rare], doc_freqs[rare])], minlength=set_count
            )
            return rare_counts + (matrix @ matrix[row]).astype(np.int64)

        return count_shared

    def minwise_tokens(self) -> np.ndarray:
        """Return each set's minimum hash under each permutation, or zeros for an empty set."""
        minhashes = np.zeros((len(self.sizes), SKETCH_TOKENS), np.uint64)
        non_empty = np.flatnonzero(self.sizes)
        for batch_start in range(0, len(non_empty), _SETS_PER_BATCH):
            rows = non_empty[batch_start : batch_start + _SETS_PER_BATCH]
            values = self.values[self.offsets[rows[0]] : self.offsets[rows[-1] + 1]]
            starts = self.offsets[rows] - self.offsets[rows[0]]
            minima = [
                np.minimum.reduceat(values * factor, starts) for factor in _PERMUTATIONS
            ]
            minhashes[rows] = np.transpose(minima)
        return minhashes


def sketch_texts(
    batches: Iterator[pa.RecordBatch], width: int, root_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, set digest, MinHash sketch and first-level node keys."""
    branches = np.arange(root_count, dtype=np.uint64)
    for block in iter_text_blocks(batches):
        sets = ShingleSets.of(block["text"], width)
        minhashes = sets.minwise_tokens()
        roots = (
            splitmix64(minhashes[:, branches % SKETCH_TOKENS] + branches)
            .ravel()
            .view(np.int64)
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sets.sizes,
                "digest": [
                    *map(
                        xxhash.xxh3_128_digest,
                        np.split(sets.values, sets.offsets[1:-1]),
                    )
                ],
                "sketch": [
                    sketch.tobytes()
                    for sketch in splitmix64(minhashes).astype(np.uint8)
                ],
                "roots": list_array(np.arange(len(block) + 1) * root_count, roots),
            }
        )


def link_sketches(
    batches: Iterator[pa.RecordBatch], min_matches: int
) -> Iterator[pa.RecordBatch]:
    """Compare each leaf's `members` pairwise and yield just enough edges to connect similar ones.

    Members must be sorted by group id. Members of the same group are already connected.
    """
    for batch in batches:
        for batch_start in range(0, len(batch), _LEAVES_PER_BATCH):
            leaves = batch["members"][batch_start : batch_start + _LEAVES_PER_BATCH]
            sizes = pc.list_value_length(leaves).to_numpy()
            ids, sketches = leaves.flatten().flatten()
            ids = ids.to_numpy()
            sketches = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
                len(ids), -1
            )
            leaf_ends = np.repeat(np.cumsum(sizes), sizes)
            rows = np.arange(len(ids))
            roots = np.maximum.accumulate(rows * mark_run_starts(leaf_ends, ids))
            for offset in range(1, sizes.max()):
                rows = rows[rows + offset < leaf_ends[rows]]
                candidates = rows[roots[rows] != roots[rows + offset]]
                match_counts = (
                    sketches[candidates] == sketches[candidates + offset]
                ).sum(axis=1, dtype=np.uint8)
                similar_rows = candidates[match_counts >= min_matches]
                roots = _union_components(roots, similar_rows, similar_rows + offset)
            yield _build_link_batch(ids, roots)


def link_texts(tile: pa.Table, width: int, threshold_percent: int) -> pa.Table:
    """Link the texts in a tile whose exact Jaccard similarity is at least `threshold_percent`.

    Texts marked `settled` are already connected, so they are never compared with each other. The
    search stops early once all texts are in one connected component.
    """
    sets = ShingleSets.of(tile["text"], width)
    sizes = sets.sizes
    count_shared = sets.intersections()
    roots = np.arange(len(tile))
    is_settled = tile["settled"].to_numpy()
    roots[is_settled] = is_settled.argmax()
    for row in np.flatnonzero(~is_settled):
        if not roots.any():
            break
        overlap = count_shared(row)
        similar_rows = np.flatnonzero(
            100 * overlap >= threshold_percent * (sizes[row] + sizes - overlap)
        )
        roots = _union_components(roots, np.full(len(similar_rows), row), similar_rows)
    return pa.Table.from_batches([_build_link_batch(tile["doc_id"].to_numpy(), roots)])


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each `left`/`right` pair and return the lowest row index in each row's component."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_link_batch(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    is_linked = ids != ids[roots]
    return pa.record_batch({"a": ids[roots][is_linked], "b": ids[is_linked]})
