"""Global row numbering of a sorted DataFrame without shuffling it to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.storage import materialize

# monotonically_increasing_id() puts the row index in this many low bits and the partition id above.
_INDEX_BITS = 33


def with_row_number(sorted_df: DataFrame, name: str) -> DataFrame:
    """Prepend a column `name` with 1-based row numbers that follow the order of `sorted_df`.

    Each row's index within its partition is offset by the row count of all earlier partitions. The
    input is materialized first so that counting and numbering see the same partitioning.
    """
    temp_cols = [f"field_{index}" for index in range(len(sorted_df.columns))]
    materialized_df = materialize(
        sorted_df.toDF(*temp_cols).withColumn("id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("id", _INDEX_BITS).cast("int")
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = F.from_json(
        F.lit(str(list(accumulate(ordered_sizes, initial=0)))), "array<bigint>"
    )
    row_number = offsets[partition_id] + F.col("id") % (1 << _INDEX_BITS) + 1
    return materialized_df.select(row_number, *temp_cols).toDF(name, *sorted_df.columns)
