"""Task-side helpers shared by the operators: text batching, tokenization and n-gram hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at a time. A longer document is never split.
BLOCK_BYTES = 2 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return slices that group whole texts into blocks of about `block_bytes` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return find_equal_runs((np.cumsum(sizes) - sizes) // block_bytes)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into blocks with about `BLOCK_BYTES` of `text` each."""
    for batch in batches:
        for block_slice in block_slices(batch["text"]):
            yield batch[block_slice]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    bounds = [*np.flatnonzero(mark_run_starts(values)).tolist(), len(values)]
    return [slice(start, stop) for start, stop in pairwise(bounds)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `sizes[i]` consecutive integers starting at `starts[i]`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A flat array of the words of several texts, where text `i` starts at `offsets[i]`."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize on ASCII whitespace. A null text has no words."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        raw_words = cls(tokens.flatten(), tokens.offsets.to_numpy())
        return raw_words.where(pc.binary_length(raw_words.values).to_numpy() > 0)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> "Words":
        values = self.values if mask.all() else self.values.filter(mask)
        return Words(values, sizes_to_offsets(mask)[self.offsets])

    def by_text(self) -> pa.ListArray:
        return list_array(self.offsets, self.values)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of `width` words within a single text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, with shape `(2, word_count)`."""
        encoded = self.values.cast(pa.binary()).dictionary_encode()
        digests = b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_pylist()))
        vocab_hashes = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        return vocab_hashes.take(encoded.indices.to_numpy(), axis=1)


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: int | np.ndarray
) -> np.ndarray:
    """Compute a rolling hash of the `widths` words at each of `starts` from per-word hashes."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    window_sums = prefix_sums[starts + widths] - prefix_sums[starts]
    return splitmix64(window_sums * _powers(_INVERSE_HASH_BASE, len(hashes))[starts])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
