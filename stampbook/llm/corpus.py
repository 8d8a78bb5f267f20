"""Spark helpers shared by the operators: table reads, text expressions and document joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions import ColumnOrName
from stampbook.operators.id_sets import prefilter_by_keys
from stampbook.operators.joins import Lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def empty_if_null(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(empty_if_null(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def hash_bucket(num_buckets: int | Column, *keys: ColumnOrName) -> Column:
    """Hash `keys` into one of `num_buckets` buckets. The result is stable across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def explode_buckets(num_buckets: int | Column) -> Column:
    """Generate one row per bucket id, from 0 to `num_buckets - 1`."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_buckets) - 1))


def document_key() -> Column:
    """Return the key for joining results back to documents.

    It includes a hash of the text to distinguish rows with null or duplicate ids.
    """
    return F.struct("doc_id", F.xxhash64(empty_if_null("text")).alias("text_hash"))


def fetch_texts(texts_df: DataFrame, lookup: Lookup) -> DataFrame:
    """Inner join to `lookup`, prefiltering the texts by key if it is too large to broadcast."""
    if not lookup.is_small:
        texts_df = prefilter_by_keys(texts_df, F.struct(*lookup.keys), lookup.rows)
    return lookup.attach(texts_df, "inner")


def join_findings(
    df: DataFrame, join_key: Column, findings_df: DataFrame, how: str
) -> DataFrame:
    """Join `df` on `join_key` to `findings_df`, which must be unique on its `key` column.

    The original columns are nested in a `row` struct to avoid name collisions. The texts are not
    shuffled as long as `findings_df` is small enough to broadcast.
    """
    keyed_df = df.select(F.struct("*").alias("row"), join_key.alias("key"))
    lookup = Lookup.store(findings_df, ["key"])
    return (
        fetch_texts(keyed_df, lookup)
        if how == "inner"
        else lookup.attach(keyed_df, how)
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows, taking those with the lowest hashes.

    A prefilter keeps about twice that many rows, so the final sort does not grow with the table.
    """
    uniform_hash = hash_bucket(1 << 53, *df.columns) / (1 << 53)
    return (
        df.where(uniform_hash < 2 * max_rows / max(df.count(), 1))
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
