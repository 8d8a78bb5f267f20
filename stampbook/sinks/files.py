"""Parquet and CSV directory writers. Each overwrites its target and raises on failure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from stampbook.functions.dialects import ESCAPED_DIALECT, CsvDialect
from stampbook.sources.delimited import QUOTED_CSV_OPTIONS
from stampbook.sources.files import read_parquet_if_present, get_table_suffix

# Gzipped and multi-line CSV files are not splittable, so keep them small.
RECORDS_PER_FILE = 200_000

# `monotonically_increasing_id` stores the row index within a partition in the lower 33 bits.
_ROWS_PER_TASK_LIMIT = 2**33


def write_table(
    rows: DataFrame,
    target: str,
    *,
    quoted: bool = False,
    dialect: CsvDialect = ESCAPED_DIALECT,
) -> None:
    """Write `.csv`, `.csv.gz` or `.parquet` based on the target's extension; raise for any other.

    CSV is written in `dialect`, or by Spark's built-in writer with standard quoting if `quoted`.
    """
    suffix = get_table_suffix(target)
    compression = "gzip" if suffix == ".csv.gz" else "none"
    if suffix == ".parquet":
        write_parquet(rows, target)
    elif quoted:
        write_quoted_csv(rows, target, compression=compression)
    else:
        write_escaped_csv(rows, target, dialect=dialect, compression=compression)


def write_parquet(
    rows: DataFrame,
    target: str,
    *,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> DataFrame:
    """Write Parquet, optionally partitioned, and return the table read back from `target`."""
    writer = (
        _build_partitioned_writer(rows, partition_by) if partition_by else rows.write
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        target, mode="overwrite", compression=compression
    )
    return read_parquet_if_present(rows.sparkSession, target, rows.schema)


def replace_partitions(
    rows: DataFrame,
    target: str,
    partition_by: Sequence[str],
    *,
    gathered: bool = False,
    compression: str | None = None,
) -> None:
    """Overwrite only the Parquet partitions present in `rows` (dynamic partition overwrite).

    Set `gathered` to skip the shuffle when `rows` is already clustered by the partition columns.
    """
    if gathered:
        writer = rows.write.partitionBy(*partition_by)
    else:
        writer = _build_partitioned_writer(rows, partition_by)
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        target, mode="overwrite", compression=compression
    )


def _build_partitioned_writer(
    rows: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Build a writer that rebalances: one file per small partition, several tasks per large one."""
    return rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def write_quoted_csv(
    rows: DataFrame, target: str, *, compression: str = "none"
) -> None:
    """Write CSV with minimal quoting. Nulls and empty strings are both written as empty fields."""
    writer = rows.write.options(
        **QUOTED_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE
    )
    # Override the comment character (`#` by default), as the writer quotes records starting with it.
    writer.option("comment", '"').csv(target, "overwrite", compression, emptyValue="")


def write_escaped_csv(
    rows: DataFrame,
    target: str,
    *,
    dialect: CsvDialect = ESCAPED_DIALECT,
    compression: str = "none",
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write CSV in the given dialect, with one header per file and no shuffle.

    The header is prepended to the first row of each file. A null placeholder row ensures that
    even an empty table produces a file with a header.
    """
    placeholder_df = rows.sparkSession.range(0, 1, 1, 1).select(
        F.lit(None).alias("record")
    )
    records_df = placeholder_df.union(rows.select(dialect.record(rows.schema)))
    is_first_in_file = (
        F.monotonically_increasing_id() % _ROWS_PER_TASK_LIMIT % records_per_file == 0
    )
    text = F.concat_ws(
        "\n", F.when(is_first_in_file, dialect.header(rows.schema)), "record"
    )
    (
        records_df.select(text)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", records_per_file)
        .text(target, compression=compression, lineSep="\n")
    )
