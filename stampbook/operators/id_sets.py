"""Compact representations of large sets of mostly consecutive bigint ids with some outliers.

One day's transaction ids are a typical example. Range filters let a scan skip files that contain
none of the ids, and a bitmap needs only one row per 64 consecutive ids.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.operators.joins import FIELD_BYTES, ROW_BYTES, get_broadcast_limit

BITMAP_SCHEMA = "_word bigint, _bits bigint"

# The Bloom filter uses as many 64-bit words as the broadcast limit allows, within these bounds. If
# even the minimum exceeds the limit, the filter is embedded in the plan as a literal.
_FEWEST_SIEVE_WORDS = 1 << 10
_MOST_SIEVE_WORDS = 1 << 19

_MAX_RANGES = 16
_MAX_BLOCKS = 20_000
_BLOCK_BITS = (14, 26, 38, 50)


@dataclass(frozen=True)
class IdRanges:
    """A small number of inclusive `ranges` covering the ids of `count` rows."""

    ranges: list[tuple[int, int]]
    count: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "IdRanges":
        """Group the ids into a bounded number of blocks and split at the widest gaps between them."""
        for bits in _BLOCK_BITS:
            by_block = df.where(F.isnotnull(key)).groupBy(F.shiftright(key, bits))
            block_stats = by_block.agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.count("*").alias("rows"),
            )
            blocks = block_stats.orderBy("low").take(_MAX_BLOCKS + 1)
            if len(blocks) <= _MAX_BLOCKS:
                break
        gaps = sorted(
            (a.high - b.low, i) for i, (a, b) in enumerate(pairwise(blocks), 1)
        )
        splits = sorted({0, len(blocks), *(i for _, i in gaps[: _MAX_RANGES - 1])})
        ranges = [
            (blocks[start].low, blocks[end - 1].high) for start, end in pairwise(splits)
        ]
        return cls(ranges, sum(block.rows for block in blocks))

    def cover(self, key: str, shift: int = 0) -> Column:
        """Build a Parquet pushdown predicate for a column of ids right-shifted by `shift` bits."""
        predicates = [
            F.col(key).between(low >> shift, high >> shift) for low, high in self.ranges
        ]
        return reduce(or_, predicates, F.lit(False))

    def part_of(self, bitmap: DataFrame) -> DataFrame:
        """Filter `bitmap` to the words that overlap these ranges."""
        return bitmap.where(self.cover("_word", 6))


def is_in_dense_block(df: DataFrame, key: str) -> Column:
    """Build a predicate for ids in the interquartile range of `df`, widened by half on each side."""
    (q1, q3), max_bigint = (
        df.agg(F.percentile_approx(key, [0.25, 0.75])).first()[0],
        (1 << 63) - 1,
    )
    margin = (q3 - q1) // 2
    return F.col(key).between(
        max(q1 - margin, -max_bigint), min(q3 + margin, max_bigint)
    )


def build_bitmap(df: DataFrame, key: Column) -> DataFrame:
    """Encode the values of `key` as a bitmap with `BITMAP_SCHEMA`."""
    return _aggregate_bitmap_words(df, F.shiftright(key, 6), _bit_mask(key))


def merge_bitmaps(words: DataFrame) -> DataFrame:
    return _aggregate_bitmap_words(words, F.col("_word"), F.col("_bits"))


def anti_join_bitmap(df: DataFrame, key: Column, bitmap: DataFrame) -> DataFrame:
    """Return rows whose `key` is not in `bitmap`. With unique keys, a word joins at most 64 rows."""
    joined = df.join(
        bitmap.hint("merge"), F.shiftright(key, 6) == F.col("_word"), "left"
    )
    is_unmatched = F.coalesce("_bits", F.lit(0)).bitwiseAND(_bit_mask(key)) == 0
    return joined.where(is_unmatched).drop("_word", "_bits")


def prefilter_by_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Use a Bloom filter to drop most rows whose `key` is not in `keys_df`, without shuffling `df`.

    The filter size is capped, so the false positive rate rises beyond a few million keys.
    Callers must follow this with an exact join. Null is treated as a regular key.
    """
    max_broadcast_words = get_broadcast_limit(df.sparkSession) // (
        ROW_BYTES + 2 * FIELD_BYTES
    )
    num_words = min(max(max_broadcast_words, _FEWEST_SIEVE_WORDS), _MOST_SIEVE_WORDS)
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    mask = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        [_bit_mask(F.shiftright(key_hash, n)) for n in (0, 6, 12)],
    )
    bloom_filter = _aggregate_bitmap_words(keys_df, word_index, mask)
    if num_words <= max_broadcast_words:
        might_contain = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
    bits_by_word = dict(bloom_filter.collect())
    bloom_literal = F.from_json(
        F.lit(str([bits_by_word.get(i, 0) for i in range(num_words)])), "array<bigint>"
    )
    return df.where(bloom_literal[word_index].bitwiseAND(mask) == mask)


def _aggregate_bitmap_words(
    df: DataFrame, word_index: Column, bits: Column
) -> DataFrame:
    return df.groupBy(word_index.alias("_word")).agg(F.bit_or(bits).alias("_bits"))


def _bit_mask(value: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
