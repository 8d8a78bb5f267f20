"""Benchmark decontamination with a broadcast set of n-gram hashes, using built-in Spark functions.

Each sliding window of a document is hashed and looked up in the set during the scan. Hash matches
are verified against the actual words. Only verified hits and one row per document are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.functions.text import ascii_lower
from stampbook.llm.corpus import (
    document_key,
    let,
    empty_if_null,
    hash_bucket,
    join_findings,
)
from stampbook.operators.joins import Lookup, get_broadcast_limit
from stampbook.storage import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Find the words in each document that are part of an n-gram from a benchmark item.

    `benchmark_df` has the columns `item_id` and `text`. Matching ignores ASCII case and ASCII
    punctuation. An item with fewer than `window_words` words yields a single n-gram, and an item
    with no words yields none.

    Returns each document's `key`, `doc_id`, `n_words`, the sorted 1-based positions of its
    `hit_words`, the sorted `item_ids` it matches, and a `contaminated` flag, set when there are
    hits and they cover at least `min_hit_percent` percent of its words.

    Null text has no words. Rows with the same id and text are deduplicated, and null is a valid
    id. An item with a null id still produces hits but is omitted from `item_ids`, and duplicate
    items count once. An empty benchmark produces no hits, and empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    ngram_lookup = Lookup.store(
        _build_benchmark_ngrams(benchmark_df, window_words), ["hash"]
    )
    widths = [
        row[0] for row in ngram_lookup.rows.select(F.size("gram")).distinct().collect()
    ]
    windows_df = _hash_windows(docs_df, sorted(widths) or [window_words])

    # If the set exceeds the broadcast limit, split it into buckets and scan the corpus once for each.
    num_buckets = (
        ngram_lookup.size_bytes
        // max(get_broadcast_limit(docs_df.sparkSession), 1 << 16)
        + 1
    )
    hit_dfs = [
        _verify_hits(
            windows_df,
            ngram_lookup.rows.where(hash_bucket(num_buckets, "hash") == bucket),
        )
        for bucket in range(num_buckets)
    ]
    hits_df = (
        reduce(DataFrame.union, map(materialize, hit_dfs))
        if num_buckets > 1
        else hit_dfs[0]
    )

    def collect_sorted_distinct(col_name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(col_name)))).alias(
            col_name
        )

    hit_count = F.size("hit_words").cast("bigint")
    is_contaminated = (hit_count > 0) & (
        100 * hit_count >= min_hit_percent * F.col("n_words")
    )
    return (
        hits_df.groupBy("key", "n_words")
        .agg(collect_sorted_distinct("hit_words"), collect_sorted_distinct("item_ids"))
        .select("key.doc_id", "*", is_contaminated.alias("contaminated"))
    )


def drop_contaminated(docs_df: DataFrame, contamination_df: DataFrame) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the rest unchanged."""
    contaminated_keys_df = contamination_df.where("contaminated").select("key")
    return join_findings(
        docs_df, document_key(), contaminated_keys_df, "left_anti"
    ).select("row.*")


def remove_benchmark_spans(
    docs_df: DataFrame, contamination_df: DataFrame
) -> DataFrame:
    """Remove each matched word and its trailing separators from `text`, keeping all rows."""
    hits_df = contamination_df.where(F.size("hit_words") > 0).select(
        "key", "n_words", "hit_words"
    )
    text = F.col("row.text")
    clean_positions = F.array_except(
        F.sequence(F.lit(1), F.col("n_words").cast("int")), "hit_words"
    )
    clean_tokens = let(
        F.regexp_extract_all(
            text, F.lit(f"[^{_SEPARATOR_CHARS}]+[{_SEPARATOR_CHARS}]*"), 0
        ),
        lambda tokens: F.transform(
            clean_positions, lambda position: F.element_at(tokens, position)
        ),
    )
    clean_text = F.concat(
        F.regexp_extract(text, f"^[{_SEPARATOR_CHARS}]*", 0),
        F.array_join(clean_tokens, ""),
    )
    row = F.col("row").withField(
        "text", F.when(F.col("hit_words").isNull(), text).otherwise(clean_text)
    )
    return (
        join_findings(docs_df, document_key(), hits_df, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _tokenize() -> Column:
    """Split `text` into words, lowercasing ASCII letters.

    The result must be non-nullable, or Spark would infer a filter that tokenizes each text again.
    """
    lowercased = ascii_lower(empty_if_null("text"))
    return F.coalesce(
        F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATOR_CHARS}]+"), 0), F.array()
    )


def _hash_words(words_col: str) -> Column:
    return F.transform(words_col, lambda word: F.xxhash64(word))


def _build_benchmark_ngrams(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark n-gram as a `gram` array, with its `hash` and `item_ids`."""
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        benchmark_df.select("item_id", _tokenize().alias("words"))
        .where(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .groupBy(F.slice("words", "start", window_words).alias("gram"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("hash", F.xxhash64(_hash_words("gram")))
    )


def _hash_windows(docs_df: DataFrame, widths: list[int]) -> DataFrame:
    """Return a window `hash` per `start` position and width. Every document has a `start` of 1."""
    hashes = [F.xxhash64(F.slice("word_hashes", "start", width)) for width in widths]
    return (
        docs_df.select(document_key().alias("key"), _tokenize().alias("words"))
        .withColumn("word_hashes", _hash_words("words"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)))),
        )
        .select("key", "words", "start", F.explode(F.array(*hashes)).alias("hash"))
    )


def _verify_hits(windows_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Return the windows that exactly match a benchmark n-gram.

    Each document's first window is always kept, so documents without hits are not dropped.
    """
    start, width = F.col("start"), F.size("gram")
    is_exact_match = F.slice("words", start, width) == F.col("gram")
    broadcast_df = F.broadcast(ngrams_df.withColumnRenamed("hash", "gram_hash"))
    is_hit = F.col("gram").isNotNull()
    return (
        windows_df.join(
            broadcast_df, (F.col("hash") == F.col("gram_hash")) & is_exact_match, "left"
        )
        .where(is_hit | (start == 1))
        .select(
            "key",
            F.size("words").cast("bigint").alias("n_words"),
            F.when(is_hit, F.sequence(start, start + width - 1)).alias("hit_words"),
            "item_ids",
        )
    )
