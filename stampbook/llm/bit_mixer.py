"""Executor-side NumPy routines for context mixing, vectorised over batches of bits.

A *gram* is a byte n-gram packed into 64 bits, with the most recent byte most significant. Each
predictor has one *slot* per context of its order, with 16 *cells* that count the values of the next
nibble. The nibble's four bits are predicted by traversing a binary tree over the cells. Slots are
stored in hash tables keyed by the full context, so different contexts never share counts.

All log-odds refer to the observed bit, so the target of every prediction is 1. Every step is
symmetric in the sign of the log-odds, which keeps the model a valid probability distribution.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from stampbook.llm.words import find_equal_runs, list_array, sizes_to_offsets, ranges

# This byte never occurs in UTF-8, so it is used to mark the start and end of each text.
_BOUNDARY_BYTE = b"\xff"
_GRAM_BYTES = 8
_SMOOTHING_COUNT = 0.4

# Predictions are quantized to int8, with this many steps per unit of log-odds.
_INPUT_SCALE = 12

# Mixer weights are selected by the nibble position and a gate: the class of the previous byte
# (ASCII letter, non-ASCII, or other).
GATE_COUNT = 3
_GATE_BY_BYTE = np.uint8(
    [2 if byte > 127 else chr(byte).isalpha() for byte in range(256)]
)
_BYTE_REPEAT_MULTIPLIER = np.uint32(0x01010101)

# Calibration map resolution: bins on each side of zero log-odds, and bins per unit of log-odds.
_MAP_REACH, _MAP_STEPS = 48, 4
MAP_BINS = 2 * _MAP_REACH + 1

_STRIDES_PER_BATCH = 32
_SLOTS_PER_BATCH = _GRAMS_AT_A_TIME = 1 << 14

# Serialized slot layout for storage and joins: the key and a row of per-cell predictions.
_STORED_ENTRY_DTYPE = np.dtype([("slot", "<i8"), ("cells", "<u4", 16)])
ROW_BYTES = _STORED_ENTRY_DTYPE["cells"].itemsize

# Lookup table entry: the slot key and its row index. Most slots have so few observations that their
# predictions are identical to many others, so tables deduplicate the rows.
ENTRY_DTYPE = np.dtype([("slot", "<i8"), ("row", "<i4")])

# Slot keys and their prediction rows. A final fallback row gives unknown slots zero log-odds.
SlotTable = tuple[pd.Index, pa.DictionaryArray]


@dataclass(frozen=True)
class MixerSettings:
    """Hyperparameters of a context-mixing model.

    `orders` is the context length of each predictor in bytes. While a text is scored, the weights
    and the calibration map are updated every `stride` bytes. Weight updates are scaled by
    `learning_rate` and clipped to `max_update`. Each symmetric pair of map bins starts every text
    with a prior of `map_memory` observed bits.
    """

    orders: tuple[int, ...] = (1, 2, 3, 4, 5)
    stride: int = 256
    learning_rate: float = 0.0005
    max_update: float = 0.05
    map_memory: float = 400.0

    def __post_init__(self) -> None:
        valid_orders = set(self.orders).intersection(range(_GRAM_BYTES))
        if not 0 < len(valid_orders) == len(self.orders):
            raise ValueError(
                f"Predictors need different orders of 0 to {_GRAM_BYTES - 1}"
            )

    @property
    def gram_mask(self) -> np.uint64:
        """Bitmask for the bytes of a gram that the predictors or the gate use."""
        return ~np.uint64((1 << 8 * (_GRAM_BYTES - 1 - max(1, *self.orders))) - 1)

    def slots(self, grams: np.ndarray) -> np.ndarray:
        """Return the slot keys for `grams`, with shape (gram, nibble, predictor)."""
        orders = np.array(self.orders, np.uint64)
        high_keys = orders << 61 | ((grams << 8)[:, None] >> (64 - 8 * orders)) << 5
        # The high nibble is part of the low nibble's context.
        low_keys = high_keys | (grams >> 60 | 16)[:, None]
        return np.stack([high_keys, low_keys], axis=1).view(np.int64)

    def cells(self, grams: np.ndarray) -> np.ndarray:
        """Return each gram's cell index within each of its `slots`."""
        nibbles = np.stack([grams >> 60, grams >> 56 & 15], axis=1).astype(np.int8)
        return nibbles[..., None].repeat(len(self.orders), axis=2)

    def training_grams(self, texts: pa.Array) -> np.ndarray:
        """Return a gram for every byte and end marker in `texts`, with unused bytes masked out."""
        grams, starts, sizes = _extract_grams(texts, 0)
        in_text = np.ones(len(grams), bool)
        in_text[ranges(starts + sizes, np.full(len(sizes), _GRAM_BYTES - 2))] = in_text[
            -1
        ] = False
        return grams[in_text] & self.gram_mask


def compute_log_odds(counts: np.ndarray, left_out: int = 0) -> np.ndarray:
    """Compute the quantized log-odds of each cell's four bits, packed into one uint32 per cell.

    Set `left_out` to 1 for leave-one-out predictions, which exclude the occurrence being predicted.
    """
    slot_counts = counts.reshape(-1, 16)
    table = np.zeros((len(slot_counts), 16, 4), np.int8)
    nonempty = np.flatnonzero(slot_counts.any(axis=1))
    nibbles = np.arange(16)
    for rows in np.split(
        nonempty, range(_SLOTS_PER_BATCH, len(nonempty), _SLOTS_PER_BATCH)
    ):
        node_counts = slot_counts[rows]
        for bit in reversed(range(4)):
            smoothed = np.maximum(node_counts - left_out, 0) + _SMOOTHING_COUNT
            log_odds = np.log(
                smoothed / (node_counts[:, nibbles[: 2 << bit] ^ 1] + _SMOOTHING_COUNT)
            )
            quantized = np.clip(np.rint(log_odds * _INPUT_SCALE), -127, 127).astype(
                np.int8
            )
            table[rows, :, bit] = quantized[:, nibbles >> (3 - bit)]
            node_counts = node_counts[:, ::2] + node_counts[:, 1::2]
    return table.view(np.uint32).ravel()


def encode_entries(
    slots: np.ndarray, counts: np.ndarray, left_out: int = 0
) -> pa.Array:
    """Serialize each slot key together with the log-odds computed from its 16 `counts`."""
    packed = np.empty(len(slots), _STORED_ENTRY_DTYPE)
    packed["slot"], packed["cells"] = slots, compute_log_odds(counts, left_out).reshape(
        -1, 16
    )
    return _to_fixed_width_array(packed.tobytes(), _STORED_ENTRY_DTYPE.itemsize).cast(
        pa.binary()
    )


def build_slot_table(entries: pa.Array) -> SlotTable:
    """Build a lookup table from distinct entries serialized by `encode_entries`."""
    packed = np.frombuffer(
        b"".join(entries.to_numpy(zero_copy_only=False)), _STORED_ENTRY_DTYPE
    )
    return build_shared_slot_table(
        packed["slot"], packed["cells"].tobytes(), np.ones(len(packed), np.int64)
    )


def build_shared_slot_table(
    slots: np.ndarray, rows: bytes, run_lengths: np.ndarray
) -> SlotTable:
    """Build a lookup table in which row `i` is shared by `run_lengths[i]` consecutive `slots`."""
    row_indices = np.arange(len(run_lengths) + 1, dtype=ENTRY_DTYPE["row"]).repeat(
        np.append(run_lengths, 1)
    )
    encoded_rows = pa.DictionaryArray.from_arrays(
        row_indices, _to_fixed_width_array(rows + bytes(ROW_BYTES), ROW_BYTES)
    )
    return pd.Index(np.ascontiguousarray(slots, ENTRY_DTYPE["slot"])), encoded_rows


def lookup_gram_predictions(
    settings: MixerSettings, tables: Sequence[SlotTable], grams: np.ndarray
) -> np.ndarray:
    """Look up each gram's prediction in each of its slots. `tables` must have disjoint keys."""
    predictions = np.zeros((len(grams), 2, len(settings.orders)), np.uint32)
    for batch in _iter_gram_slices(grams):
        slots = settings.slots(grams[batch])
        cells = settings.cells(grams[batch])
        for index, table in tables:
            positions = index.get_indexer(slots.ravel()).reshape(slots.shape)
            row_indices = table.indices.to_numpy().take(positions).astype(np.intp)
            cell_predictions = np.frombuffer(table.dictionary.buffers()[1], np.uint32)
            predictions[batch] |= cell_predictions.take(16 * row_indices + cells)
    return predictions


def find_missing_gram_slots(
    settings: MixerSettings, table: SlotTable, grams: np.ndarray
) -> pa.ListArray:
    """Return, for each gram, the slot keys that are missing from `table`."""
    chunks = []
    for batch in _iter_gram_slices(grams):
        slots = settings.slots(grams[batch])
        is_missing = table[0].get_indexer(slots.ravel()).reshape(slots.shape) < 0
        chunks.append(
            list_array(sizes_to_offsets(is_missing.sum(axis=(1, 2))), slots[is_missing])
        )
    return pa.concat_arrays(chunks)


def find_missing_text_slots(
    settings: MixerSettings, table: SlotTable, texts: pa.Array
) -> pa.ListArray:
    """Return, for each text, the slot keys of its distinct grams that are missing from `table`."""
    grams, codes, starts, sizes = _dictionary_encode_grams(settings, texts, 0)
    missing = find_missing_gram_slots(settings, table, grams)
    positions = np.flatnonzero((missing.value_lengths().to_numpy() > 0)[codes])
    text_indices = np.searchsorted(starts, positions, "right") - 1
    pair_keys = (text_indices * len(grams) + codes[positions])[
        positions < (starts + sizes)[text_indices]
    ]
    text_indices, gram_indices = np.divmod(np.unique(pair_keys), len(grams))
    missing = missing.take(gram_indices)
    text_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return list_array(missing.offsets.to_numpy()[text_offsets], missing.values)


def compute_fit_statistics(
    weights: np.ndarray, grams: np.ndarray, predictions: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the per-gate log-likelihood gradient and negative Hessian, then the map bin counts.

    All three are flattened and concatenated into one array.
    """
    inputs = _unpack_inputs(predictions.reshape(len(grams), 2, weights.shape[-1]))
    gates = np.repeat(_select_gates(grams), 4)
    counts = np.repeat(counts, 4).astype(float)
    gradient = np.zeros(weights.shape)
    hessian = np.zeros((*weights.shape, weights.shape[-1]))
    bin_counts = np.zeros(MAP_BINS)
    for gate in range(GATE_COUNT):
        indices = np.flatnonzero(gates == gate)
        sample_weights = counts[indices]
        for nibble in range(2):
            features = inputs[nibble].take(indices, axis=1) / _INPUT_SCALE
            log_odds = weights[nibble, gate] @ features
            error = _prediction_error(log_odds)
            gradient[nibble, gate] = features @ (sample_weights * error)
            hessian[nibble, gate] = (
                features * (sample_weights * error * (1 - error))
            ) @ features.T
            bin_counts += np.bincount(
                _compute_map_bins(log_odds), sample_weights, MAP_BINS
            )
    return np.concatenate([gradient.ravel(), hessian.ravel(), bin_counts])


def compute_text_bits(
    settings: MixerSettings,
    tables: Sequence[SlotTable],
    initial_weights: np.ndarray,
    initial_map: np.ndarray,
    texts: pa.Array,
) -> np.ndarray:
    """Compute the code length of each text in bits, including its end marker.

    Each text updates its own copy of the weights and the calibration map.
    """
    stride = settings.stride
    grams, codes, starts, sizes = _dictionary_encode_grams(settings, texts, stride)
    predictions = lookup_gram_predictions(settings, tables, grams)
    gram_gates = _select_gates(grams)
    windows = np.lib.stride_tricks.sliding_window_view(codes, stride)
    weights = np.tile(initial_weights.astype(np.float32), (len(texts), 1, 1, 1))
    maps = np.tile(initial_map * settings.map_memory, (len(texts), 1))
    bits = np.zeros(len(texts))
    gate_ids = np.arange(GATE_COUNT, dtype=np.uint8)[:, None]
    for batch, offset in _iter_stride_batches(sizes, stride):
        batch_codes = windows[starts[batch] + offset]
        in_text = np.arange(offset, offset + stride) < sizes[batch, None]
        is_active = (gram_gates.take(batch_codes)[:, None] == gate_ids) & in_text[
            :, None
        ]
        gates = (is_active * _BYTE_REPEAT_MULTIPLIER).view(np.uint8).astype(np.float32)

        inputs = _unpack_inputs(predictions.take(batch_codes, axis=0)).astype(
            np.float32
        )
        log_odds = np.einsum(
            "lhgt,lgt->lht", weights[batch] / _INPUT_SCALE @ inputs, gates
        )
        bins = _compute_map_bins(
            log_odds, MAP_BINS * np.arange(len(batch), dtype=np.float32)[:, None, None]
        )
        bin_counts = np.bincount(bins.ravel(), minlength=MAP_BINS * len(batch)).reshape(
            -1, MAP_BINS
        )
        # No gate is active past the end of a text, so remove those bits from the zero log-odds bin.
        bin_counts[:, _MAP_REACH] -= 8 * (stride - in_text.sum(axis=1))
        map_counts = maps[batch]
        bits[batch] -= (
            bin_counts * np.log2(map_counts / (map_counts + map_counts[:, ::-1]))
        ).sum(axis=1)

        maps[batch] += bin_counts
        gradient = (
            _prediction_error(log_odds)[:, :, None] * gates[:, None]
        ) @ inputs.swapaxes(2, 3)
        update = settings.learning_rate / _INPUT_SCALE * gradient
        weights[batch] += np.clip(update, -settings.max_update, settings.max_update)
    return bits


def refining_map(bin_counts: Sequence[float]) -> np.ndarray:
    """Build the calibration map, which holds the empirical probability of each log-odds bin.

    Bins with few observations are smoothed towards their predicted probability.
    """
    prior = _prediction_error(-np.arange(-_MAP_REACH, _MAP_REACH + 1) / _MAP_STEPS)
    smoothed = np.asarray(bin_counts) + 16 * prior
    return smoothed / (smoothed + smoothed[::-1])


def _to_fixed_width_array(data: bytes, width: int) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(width), len(data) // width, [None, pa.py_buffer(data)]
    )


def _extract_grams(
    texts: pa.Array, padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding view of the grams in the joined texts, plus each text's start and size."""
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    separator = _BOUNDARY_BYTE * (_GRAM_BYTES - 1)
    joined = separator.join([b"", *encoded, _BOUNDARY_BYTE * (padding + 1)])
    lengths = np.array([len(text) for text in encoded], np.int64)
    grams = np.ndarray(len(joined) - len(separator), "<u8", joined, strides=(1,))
    return grams, sizes_to_offsets(lengths + len(separator))[:-1], lengths + 1


def _dictionary_encode_grams(
    settings: MixerSettings, texts: pa.Array, padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like `_extract_grams`, but return the distinct masked grams and each position's code."""
    grams, starts, sizes = _extract_grams(texts, padding)
    encoded = pa.array(grams & settings.gram_mask).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), starts, sizes


def _iter_gram_slices(grams: np.ndarray) -> Iterator[slice]:
    for start in range(0, max(len(grams), 1), _GRAMS_AT_A_TIME):
        yield slice(start, start + _GRAMS_AT_A_TIME)


def _iter_stride_batches(
    sizes: np.ndarray, stride: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield batches of text indices, each with the byte offset of the stride to process next."""
    stride_counts = -(-sizes // stride)
    steps = ranges(np.zeros_like(stride_counts), stride_counts)
    order = np.argsort(steps, kind="stable")
    text_indices = np.repeat(np.arange(len(sizes)), stride_counts)[order]
    steps = steps[order]
    for run in find_equal_runs(steps):
        for start in range(run.start, run.stop, _STRIDES_PER_BATCH):
            yield text_indices[
                start : min(start + _STRIDES_PER_BATCH, run.stop)
            ], steps[start] * stride


def _unpack_inputs(predictions: np.ndarray) -> np.ndarray:
    """Unpack (..., gram, nibble, predictor) to (..., nibble, predictor, bit).

    The values remain scaled by `_INPUT_SCALE`.
    """
    return np.moveaxis(predictions, -3, -1).copy().view(np.int8)


def _select_gates(grams: np.ndarray) -> np.ndarray:
    return _GATE_BY_BYTE.take((grams >> 48).astype(np.uint8))


def _prediction_error(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 - 0.5 * np.tanh(0.5 * log_odds)


def _compute_map_bins(log_odds: np.ndarray, offset: np.ndarray | int = 0) -> np.ndarray:
    bins = log_odds * _MAP_STEPS
    np.rint(bins, out=bins).clip(-_MAP_REACH, _MAP_REACH, out=bins)
    bins += offset + _MAP_REACH
    return bins.astype(np.intp)
