"""Readers for tables that are stored as files of one format."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from stampbook.functions import column_named
from stampbook.operators.calendar import list_days
from stampbook.sources.delimited import read_escaped_csv, read_quoted_csv
from stampbook.storage import FileStore

TABLE_SUFFIXES = (".csv", ".csv.gz", ".parquet")


def get_table_suffix(path: str) -> str:
    """Return the path's suffix from `TABLE_SUFFIXES`, or raise `ValueError` if none matches."""
    for suffix in TABLE_SUFFIXES:
        if path.endswith(suffix):
            return suffix
    raise ValueError(f"{path} must end in one of {', '.join(TABLE_SUFFIXES)}")


def read_table(
    spark: SparkSession, path: str, schema: StructType, *, quoted: bool = False
) -> DataFrame:
    """Read a table written by `write_table`, inferring the format from the path's suffix."""
    if get_table_suffix(path) == ".parquet":
        return spark.read.schema(schema).parquet(path)
    return (read_quoted_csv if quoted else read_escaped_csv)(spark, path, schema)


def read_parquet_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the columns of `schema` in order, or return an empty DataFrame if `path` is missing."""
    reader = spark.read.schema(schema)
    empty_df = reader.parquet()
    if not FileStore(spark, path).exists(path):
        return empty_df
    return reader.parquet(path).select(*map(column_named, empty_df.columns))


def build_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int
) -> DataStreamReader:
    """Build a reader that picks up every new file. By default, Spark skips old timestamps."""
    return spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    )


def read_dated_parquet(
    spark: SparkSession,
    root: str,
    first_day: date,
    last_day: date,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read an inclusive date range from Parquet partitioned as `year=Y/month=M/day=D`.

    The partition columns come from the directory names, which may be zero-padded. Partitions
    outside the range are never listed. `schema` is required only if the range may have no partitions.
    """
    store = FileStore(spark, root)
    partition_paths = []
    for day in list_days(first_day, last_day):
        partition_paths += store.glob(
            root, f"year={day.year}/month={{,0}}{day.month}/day={{,0}}{day.day}"
        )
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", root).parquet(*partition_paths)
