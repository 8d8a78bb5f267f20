"""Shuffle partition sizing and hot key detection for skewed data.

These estimates only affect how rows are partitioned. Every operator that uses them returns the
same result regardless of which keys are classified as hot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBE_FRACTION_SETTING = "spark.stampbook.hotKeys.probeFraction"
MIN_ROWS_SETTING = "spark.stampbook.hotKeys.minRows"
ROWS_PER_TASK_CONF_KEY = "spark.stampbook.shuffle.rowsPerTask"
DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_MIN_ROWS = 10_000
DEFAULT_ROWS_PER_TASK = 500_000

# A key is hot if its row count exceeds 1 / TASK_PARTS of the average partition size.
TASK_PARTS = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_CONF_KEY, str(DEFAULT_ROWS_PER_TASK))
    )


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Return a partition count for `dfs` that uses every core and bounds the rows per task.

    Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition
    count. Narrow rows grow to many times their compressed size when sorted or grouped.
    """
    spark = dfs[0].sparkSession
    rows_per_task = get_rows_per_task(dfs[0])
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(dfs[0])
    )
    return max(sum(df.count() for df in dfs) // rows_per_task + 1, min_partitions)


def build_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot values of `keys`, or None if there are none.

    Frequencies are sampled in one pass over the key columns. Null is treated as a regular value.
    At most `TASK_PARTS` keys per shuffle partition can be hot, which bounds the rows collected.
    """
    conf = df.sparkSession.conf
    fraction = float(conf.get(PROBE_FRACTION_SETTING, str(DEFAULT_SAMPLE_FRACTION)))
    min_rows = int(conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    max_hot_keys = TASK_PARTS * get_shuffle_partitions(df)

    key_hash = F.xxhash64(*keys)
    sample_df = df.sample(fraction, seed=0).select(key_hash.alias("key_hash"))
    # The row with a null hash is the rollup's grand total.
    top_keys = (
        sample_df.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    counts = dict(top_keys)
    sample_size = counts.pop(None, 0)
    threshold = max(sample_size / max_hot_keys, min_rows * fraction)
    hot_hashes = [value for value, count in counts.items() if count > threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Keep one arbitrary row per key, hash-partitioned by key into `num_partitions` partitions.

    Hot keys are deduplicated before repartitioning. They are detected in `df`, or in `bound` if
    given: a DataFrame that is cheaper to scan and contains all the keys of `df`.
    """
    is_hot = build_hot_key_condition(df if bound is None else bound, keys)
    if is_hot is not None:
        df = df.where(~is_hot).unionByName(df.where(is_hot).dropDuplicates(list(keys)))
    return df.repartition(num_partitions, *keys).dropDuplicates(list(keys))
