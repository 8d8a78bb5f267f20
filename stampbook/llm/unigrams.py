"""An exact unigram model with add-one smoothing, used as the baseline for context mixer scores."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.llm.corpus import empty_if_null
from stampbook.llm.words import Words, block_slices, iter_text_blocks
from stampbook.operators.joins import salted_join
from stampbook.storage import materialize, materialize_with_metrics

# The most frequent words are broadcast, taking at most MAX_COMMON_WORDS * _COMMON_WORD_BYTES bytes.
MAX_COMMON_WORDS = 1 << 18
_COMMON_WORD_BYTES = 48

_BLOCKS_PER_COUNT = 16
_LOOKUP_BLOCK_BYTES = 4 << 20
_COMMON_SCORES_SCHEMA = (
    "struct<n_words: bigint, log_counts: double, rare: array<string>>"
)


def with_unigram_scores(
    docs: DataFrame,
    training_docs: DataFrame,
    *passthrough_cols: Column,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return `passthrough_cols` followed by `n_tokens`, `n_known`, `train_tokens` and `base_score`.

    Tokens are the ASCII-lowercased words plus one end-of-text token. The score is the sum over all
    tokens of `log10((c + 1) / (N + V + 1))`, where `c` is the token's count in `training_docs`, `N`
    is the total token count and `V` is the vocabulary size. Common words are looked up in a
    size-bounded broadcast, and the rest with a salted join.

    Each input row produces one output row. A null text has only the end-of-text token. With no
    training rows, every token is out of vocabulary and every score is 0.
    """
    vocabulary, totals = materialize_with_metrics(
        _count_words(training_docs), tokens=F.sum("count"), distinct=F.count("*")
    )
    end_token_count = training_docs.count()
    token_count = (totals["tokens"] or 0) + end_token_count
    vocab_size = totals["distinct"] + (end_token_count > 0)

    partial_scores = materialize(
        docs.select(
            F.struct(*passthrough_cols).alias("carried"),
            _score_common_words(vocabulary, common_words, empty_if_null("text")).alias(
                "common"
            ),
        ).select("carried", "common.*", F.monotonically_increasing_id().alias("row"))
    )
    rare_scores = (
        salted_join(
            partial_scores.select("row", F.explode("rare").alias("word")),
            vocabulary,
            ["word"],
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("known"),
            # Sum as decimals so the result does not depend on row order.
            F.sum(F.log10(F.col("count") + 1).cast("decimal(18, 13)")).alias(
                "rare_log_counts"
            ),
        )
    )
    n_tokens = F.col("n_words") + 1
    n_known = (
        F.col("n_common") + F.coalesce("known", F.lit(0)) + int(end_token_count > 0)
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    base_score = (
        log_counts
        + np.log10(end_token_count + 1)
        - n_tokens * np.log10(token_count + vocab_size + 1)
    )
    return (
        partial_scores.withColumn("n_common", F.col("n_words") - F.size("rare"))
        .join(rare_scores, "row", "left")
        .select(
            "carried.*",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            F.lit(token_count).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
        )
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_blocks = (
            Words.of(pc.ascii_lower(block["text"])).values
            for block in iter_text_blocks(batches)
        )
        block_counts = (
            pa.Table.from_struct_array(words.value_counts()) for words in word_blocks
        )
        while partial_counts := list(islice(block_counts, _BLOCKS_PER_COUNT)):
            by_word = pa.concat_tables(partial_counts).group_by(
                "values", use_threads=False
            )
            combined = by_word.aggregate([("counts", "sum")]).select(
                ["values", "counts_sum"]
            )
            yield from combined.rename_columns(["word", "count"]).to_batches()

    return (
        docs.select(empty_if_null("text").alias("text"))
        .mapInArrow(count_partition, "word string, count bigint")
        .repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _score_common_words(
    vocabulary: DataFrame, common_words: int, text: Column
) -> Column:
    """Return `n_words`, the sum of `log10(c + 1)` over common words, and the other `rare` words."""
    short_words = vocabulary.where(F.octet_length("word") <= _COMMON_WORD_BYTES)
    top_words = (
        short_words.orderBy(F.desc("count"), "word").limit(common_words).toArrow()
    )
    broadcast_vocab = vocabulary.sparkSession.sparkContext.broadcast(
        (
            top_words["word"].combine_chunks(),
            np.log10(np.append(top_words["count"].to_numpy(), 0) + 1),
        )
    )

    def score_block(texts: pa.Array) -> pa.StructArray:
        common_vocab, log_counts = broadcast_vocab.value
        words = Words.of(pc.ascii_lower(texts))
        word_ids = (
            pc.index_in(words.values, common_vocab)
            .fill_null(len(common_vocab))
            .to_numpy()
        )
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        log_count_sums = np.bincount(
            text_indices, log_counts[word_ids], len(texts)
        ).astype(float)
        arrays = [
            words.counts,
            log_count_sums,
            words.where(word_ids == len(common_vocab)).by_text(),
        ]
        return pa.StructArray.from_arrays(arrays, ["n_words", "log_counts", "rare"])

    @F.arrow_udf(_COMMON_SCORES_SCHEMA)
    def common_scores(texts: pa.Array) -> pa.Array:
        blocks = block_slices(texts, _LOOKUP_BLOCK_BYTES)
        return pa.concat_arrays([score_block(texts[rows]) for rows in blocks])

    return common_scores(text)
