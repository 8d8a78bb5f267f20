"""List the objects in a directory or bucket as a DataFrame.

Keys are relative to the root. Prefixes match as strings, not as directories: `inbox` also matches
`inbox_resent/`. All objects are listed regardless of name or size, except those in the staging
directories of uncommitted writes.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.operators.skew import get_shuffle_partitions
from stampbook.sources.stores import walk_folders
from stampbook.storage import FileStore, materialize_with_count

_ENTRY_SCHEMA = "key string, size_bytes bigint, modified_at timestamp_ntz"


def filter_by_prefix(objects_df: DataFrame, prefix: str) -> DataFrame:
    return objects_df.where(F.col("object_key").startswith(prefix))


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Return each object's `object_key`, `size_bytes` and `modified_at` without opening any file.

    Listing runs on the executors. Each pass repartitions the pending folders across more tasks.
    """
    root, is_folder = _qualify_root(spark, root), F.isnull("size_bytes")
    folders_df = spark.range(0, 1, 1, 1).select(
        F.lit(prefix[: prefix.rfind("/") + 1]).alias("key")
    )
    object_dfs, folder_count = [], 1
    while folder_count:
        entries_df = folders_df.mapInArrow(
            lambda batches: walk_folders(batches, root, prefix), _ENTRY_SCHEMA
        )
        entries_df, folder_count = materialize_with_count(entries_df, is_folder)
        object_dfs.append(entries_df.where(~is_folder))
        num_partitions = min(folder_count + 1, get_shuffle_partitions(entries_df))
        folders_df = entries_df.where(is_folder).repartition(num_partitions, "key")
    return reduce(DataFrame.union, object_dfs).withColumnRenamed("key", "object_key")


def list_objects_with_locations(
    spark: SparkSession, root: str, prefix: str = ""
) -> DataFrame:
    """Like `list_objects`, but add the fully qualified `location` that tasks read each object from."""
    location = F.concat(F.lit(f"{_qualify_root(spark, root)}/"), "object_key")
    return list_objects(spark, root, prefix).withColumn("location", location)


def _qualify_root(spark: SparkSession, root: str) -> str:
    return FileStore(spark, root).qualified(root).rstrip("/")
