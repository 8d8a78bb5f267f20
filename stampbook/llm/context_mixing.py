"""Language-model scoring with online logistic context mixing.

Predictors of several orders each predict the next bit from a hashed context. A logistic mixer,
whose weights are selected by a gate, combines the predictions, and an adaptive probability map
refines the result. See Mahoney, "Adaptive weighing of context models for lossless data
compression", 2005.

A compressor learns all of this in one sequential pass, which cannot be distributed. Instead, Spark
counts every distinct n-gram in the training corpus. The predictors, the initial mixer weights and
the map are all derived from those counts, so they cover every training byte. The weights and the
map then continue to update online within each scored text. Scores do not depend on the order or
partitioning of the documents.

Every context in the corpus has its own slot, so the model grows with the corpus. The most frequent
slots are broadcast, up to the session's broadcast limit, with identical predictions deduplicated.
The remaining slots stay in a materialized table and are joined to the texts that need them. Scores
do not depend on the broadcast limit either.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.llm import bit_mixer
from stampbook.llm.bit_mixer import (
    ENTRY_DTYPE,
    GATE_COUNT,
    MAP_BINS,
    ROW_BYTES,
    MixerSettings,
    SlotTable,
)
from stampbook.llm.corpus import empty_if_null, join_findings
from stampbook.llm.words import (
    block_slices,
    list_array,
    mark_run_starts,
    iter_text_blocks,
)
from stampbook.operators.joins import get_broadcast_limit, salted_join
from stampbook.storage import materialize

# A task pre-aggregates counts in memory and flushes them once it exceeds this many distinct keys.
_KEYS_PER_TASK = 1_000_000

# Larger blocks score more texts together, so a long text is processed alone for fewer strides.
_SCORING_BLOCK_BYTES = 8 << 20

# Number of frequency bands per doubling of a slot's count, used to rank slots for broadcast.
_FREQUENCY_BANDS = 8

# Newton's method stops once a step improves the loss by less than this many nats per bit.
_TOLERANCE = 1e-4
_RIDGE_PENALTY = 10.0
_MAX_STEP = 0.5


@dataclass(frozen=True)
class SlotStore:
    """A broadcast `SlotTable` of `common` slots, plus any `rare` ones as `slot`, `entry` rows."""

    common: Broadcast
    rare: DataFrame | None

    def attach(
        self, df: DataFrame, join_key: Column, missing_slots: Column
    ) -> DataFrame:
        """Return each input row as a `row` struct, with the `rare` entries for its `missing_slots`.

        Rows that share a `join_key` also receive each other's entries, which is harmless.
        """
        # Use empty arrays: Spark takes quadratic time to send a run of null arrays to Python.
        empty_array = F.array().cast("array<binary>")
        if self.rare is None:
            return df.select(F.struct("*").alias("row"), empty_array.alias("rare"))
        requested_df = materialize(
            df.select(join_key.alias("key"), missing_slots.alias("slots"))
        )
        requested_df = requested_df.select(
            "key", F.explode(F.array_distinct("slots")).alias("slot")
        )
        matched_df = salted_join(requested_df, self.rare, ["slot"])
        entries_by_key_df = matched_df.groupBy("key").agg(
            F.collect_set("entry").alias("rare")
        )
        joined_df = join_findings(df, join_key, entries_by_key_df, "left")
        return joined_df.select("row", F.coalesce("rare", empty_array).alias("rare"))


@dataclass(frozen=True)
class ContextMixer:
    """A trained model. Its rare slots are valid only while the training scratch space exists."""

    settings: MixerSettings
    slots: SlotStore
    weights: np.ndarray
    refining_map: np.ndarray

    def with_bits(self, docs_df: DataFrame) -> DataFrame:
        """Add `bits`, the code length of each row's full `text` plus an end-of-text marker.

        Also adds `bits_per_byte`, the code length per UTF-8 byte with the marker counted as one
        byte. Lower values mean the text is more like the training corpus. Null text is treated as
        empty.
        """
        settings = self.settings
        common_slots = self.slots.common
        initial_state = self.weights, self.refining_map

        @F.arrow_udf("array<bigint>")
        def find_missing_slots(texts: pa.Array) -> pa.Array:
            chunks = []
            for block in _iter_scoring_blocks(texts):
                chunks.append(
                    bit_mixer.find_missing_text_slots(
                        settings, common_slots.value, texts[block]
                    )
                )
            return pa.concat_arrays(chunks)

        @F.arrow_udf("double")
        def compute_bits(texts: pa.Array, rare_entries: pa.Array) -> pa.Array:
            bits = np.zeros(len(texts))
            for block in _iter_scoring_blocks(texts):
                tables = _load_slot_tables(common_slots, rare_entries[block])
                bits[block] = bit_mixer.compute_text_bits(
                    settings, tables, *initial_state, texts[block]
                )
            return pa.array(bits)

        text = empty_if_null("text")
        joined_df = self.slots.attach(
            docs_df, F.xxhash64(text), find_missing_slots(text)
        )
        scored_row = F.col("row").withField("bits", F.col("bits"))
        return (
            joined_df.withColumn(
                "bits", compute_bits(empty_if_null("row.text"), "rare")
            )
            .select(scored_row.alias("row"))
            .select("row.*")
            .withColumn("bits_per_byte", F.col("bits") / (F.octet_length(text) + 1))
        )


def train_context_mixer(
    docs_df: DataFrame, settings: MixerSettings = MixerSettings()
) -> ContextMixer:
    """Train a context-mixing model on the `text` column of `docs_df`.

    Null text is treated as empty, and duplicate rows are counted each time. Empty input produces
    a uniform model that assigns eight bits to every byte.
    """

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_blocks = (
            settings.training_grams(block["text"])
            for block in iter_text_blocks(batches)
        )
        return _combine_gram_counts(
            np.unique(grams.view(np.int64), return_counts=True) for grams in gram_blocks
        )

    grams_df = materialize(
        docs_df.select(empty_if_null("text").alias("text"))
        .mapInArrow(count_grams, "gram bigint, count bigint")
        .repartition("gram")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    entries_df = materialize(_build_slot_entries(grams_df, settings))
    rare_band = _find_highest_rare_band(entries_df)
    # Fit on leave-one-out predictions: in-sample, the longest contexts would always look best.
    leave_one_out_store = _build_slot_store(entries_df, "left_out", rare_band)
    predictions_df = materialize(
        _with_predictions(grams_df, leave_one_out_store, settings)
    )
    leave_one_out_store.common.destroy()
    weights, bits_per_bin = _fit_weights(predictions_df, settings)
    slot_store = _build_slot_store(entries_df, "counted", rare_band)
    return ContextMixer(
        settings, slot_store, weights, bit_mixer.refining_map(bits_per_bin)
    )


def _combine_gram_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted n-grams and their counts map-side, before the shuffle."""
    grams = counts = np.empty(0, np.int64)
    for new_grams, new_counts in partial_counts:
        grams = np.append(grams, new_grams)
        counts = np.append(counts, new_counts)
        order = np.argsort(grams, kind="stable")
        run_starts = np.flatnonzero(mark_run_starts(grams[order]))
        grams = grams[order[run_starts]]
        counts = np.add.reduceat(counts[order], run_starts)
        if len(grams) > _KEYS_PER_TASK:
            yield pa.record_batch({"gram": grams, "count": counts})
            grams = counts = np.empty(0, np.int64)
    yield pa.record_batch({"gram": grams, "count": counts})


def _build_slot_entries(grams_df: DataFrame, settings: MixerSettings) -> DataFrame:
    """Return each `slot` with its frequency `band` and its encoded entries.

    The `counted` entry uses the full counts, and `left_out` is the leave-one-out version. Slots
    with identical counts have the same `pattern` and share a prediction row in both versions.
    """

    def explode_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = _to_uint64(batch["gram"])
            slots = settings.slots(grams).ravel()
            cells = settings.cells(grams).ravel()
            counts = batch["count"].to_numpy().repeat(2 * len(settings.orders))
            yield pa.record_batch({"slot": slots, "cell": cells, "count": counts})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch["slot"].to_numpy(), batch["counts"].flatten().to_numpy()
            encoded = batch.drop_columns("counts").append_column(
                "counted", bit_mixer.encode_entries(*inputs)
            )
            yield encoded.append_column(
                "left_out", bit_mixer.encode_entries(*inputs, left_out=1)
            )

    cell, count = F.col("cell"), F.col("count")
    counts = F.array(
        *[F.sum(F.when(cell == value, count).otherwise(0)) for value in range(16)]
    )
    return (
        grams_df.mapInArrow(explode_cells, "slot bigint, cell tinyint, count bigint")
        .groupBy("slot", "cell")
        .agg(F.sum(count).alias("count"))
        .repartition("slot")
        .groupBy("slot")
        .agg(
            counts.alias("counts"),
            F.floor(_FREQUENCY_BANDS * F.log2(F.sum(count))).alias("band"),
        )
        .withColumn("pattern", F.xxhash64("counts"))
        .mapInArrow(
            encode_batches,
            "slot bigint, band bigint, pattern bigint, counted binary, left_out binary",
        )
    )


def _find_highest_rare_band(entries_df: DataFrame) -> int | None:
    """Return the highest band that does not fit within the broadcast limit, or None if all fit."""
    # Count each shared prediction row once, in the highest band that uses it.
    patterns_df = entries_df.groupBy("pattern").agg(F.max("band").alias("band"))
    sizes_df = entries_df.select("band", F.lit(ENTRY_DTYPE.itemsize).alias("size"))
    sizes_df = sizes_df.union(patterns_df.select("band", F.lit(ROW_BYTES)))
    remaining_bytes = get_broadcast_limit(entries_df.sparkSession)
    for band, band_bytes in sorted(
        sizes_df.groupBy("band").sum("size").collect(), reverse=True
    ):
        remaining_bytes -= band_bytes
        if remaining_bytes < 0:
            return band
    return None


def _build_slot_store(
    entries_df: DataFrame, entry_col: str, rare_band: int | None
) -> SlotStore:
    entry = F.col(entry_col).alias("entry")
    prediction_row = F.substring(entry_col, -ROW_BYTES, ROW_BYTES)
    rare_df = None
    if rare_band is not None:
        rare_df = entries_df.where(F.col("band") <= rare_band).select("slot", entry)
        entries_df = entries_df.where(F.col("band") > rare_band)
    grouped_by_row = entries_df.select(prediction_row.alias("row"), "slot").groupBy(
        "row"
    )
    rows, slots = grouped_by_row.agg(F.collect_list("slot")).toArrow().columns
    slots = slots.combine_chunks()
    rows = b"".join(rows.to_numpy())
    slots_per_row = slots.value_lengths().to_numpy()
    common_table = bit_mixer.build_shared_slot_table(
        slots.flatten().to_numpy(), rows, slots_per_row
    )
    return SlotStore(
        entries_df.sparkSession.sparkContext.broadcast(common_table), rare_df
    )


def _load_slot_tables(
    common_slots: Broadcast, rare_entries: pa.Array
) -> list[SlotTable]:
    entries = rare_entries.flatten().unique()
    return (
        [common_slots.value, bit_mixer.build_slot_table(entries)]
        if len(entries)
        else [common_slots.value]
    )


def _iter_scoring_blocks(texts: pa.Array) -> Iterator[slice]:
    """Yield block slices of `texts`, releasing unused Arrow memory between blocks.

    Arrow would otherwise retain each block's memory, which a worker cannot afford while it also
    holds the slot table.
    """
    for block in block_slices(texts, _SCORING_BLOCK_BYTES):
        pa.default_memory_pool().release_unused()
        yield block
    pa.default_memory_pool().release_unused()


def _with_predictions(
    grams_df: DataFrame, slot_store: SlotStore, settings: MixerSettings
) -> DataFrame:
    """Return each `gram` and its `count`, with the predictions of all its slots in `predicted`."""
    common_slots = slot_store.common
    slots_per_gram = 2 * len(settings.orders)

    @F.arrow_udf("array<bigint>")
    def find_missing_slots(grams: pa.Array) -> pa.Array:
        return bit_mixer.find_missing_gram_slots(
            settings, common_slots.value, _to_uint64(grams)
        )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = _load_slot_tables(common_slots, batch["rare"])
            values = bit_mixer.lookup_gram_predictions(
                settings, tables, _to_uint64(batch["gram"])
            )
            predictions = list_array(
                np.arange(len(batch) + 1) * slots_per_gram,
                values.view(np.int32).ravel(),
            )
            yield batch.drop_columns("rare").append_column("predicted", predictions)

    joined_df = slot_store.attach(
        grams_df, F.col("gram"), find_missing_slots("gram")
    ).select("row.*", "rare")
    return joined_df.mapInArrow(
        predict, "gram bigint, count bigint, predicted array<int>"
    )


def _fit_weights(
    predictions_df: DataFrame, settings: MixerSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each gate's regularized maximum-likelihood weights and the bit count per map bin."""
    num_orders = len(settings.orders)
    weights = uniform_weights = np.full((2, GATE_COUNT, num_orders), 1 / num_orders)
    max_step, prev_gain = _MAX_STEP, np.inf
    while True:
        stats = _aggregate_fit_statistics(predictions_df, weights)
        gradient, hessian, bits_per_bin = np.split(stats, [weights.size, -MAP_BINS])
        gradient = gradient.reshape(weights.shape) - _RIDGE_PENALTY * (
            weights - uniform_weights
        )
        hessian = hessian.reshape(*weights.shape, num_orders) + _RIDGE_PENALTY * np.eye(
            num_orders
        )
        step = np.linalg.solve(hessian, gradient[..., None])[..., 0]
        step /= np.maximum(1, np.abs(step).max(axis=-1, keepdims=True) / max_step)
        gain = (gradient * step).sum() / 2
        if gain <= _TOLERANCE * bits_per_bin.sum():
            return weights, bits_per_bin
        max_step = max_step / 2 if gain >= prev_gain else max_step
        prev_gain = gain
        # Round away floating-point differences caused by the order in which task sums are added.
        weights = np.round(weights + step, 4)


def _aggregate_fit_statistics(
    predictions_df: DataFrame, weights: np.ndarray
) -> np.ndarray:
    num_stats = weights.size * (1 + weights.shape[-1]) + MAP_BINS

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_stats)
        for batch in batches:
            predictions = batch["predicted"].flatten().to_numpy()
            counts = batch["count"].to_numpy()
            sums += bit_mixer.compute_fit_statistics(
                weights, _to_uint64(batch["gram"]), predictions, counts
            )
        yield pa.record_batch({"index": np.arange(num_stats), "value": sums})

    partial_sums_df = predictions_df.mapInArrow(
        aggregate_partition, "index bigint, value double"
    )
    totals = dict(partial_sums_df.groupBy("index").sum("value").collect())
    return np.array([totals.get(index, 0.0) for index in range(num_stats)])


def _to_uint64(grams: pa.Array) -> np.ndarray:
    return grams.to_numpy().view(np.uint64)
