"""Export jobs for warehouse tables. Each job reads its output back and returns it."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.concurrency import run_concurrently
from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dialects import ESCAPED_DIALECT, CsvDialect
from stampbook.functions.numbers import total
from stampbook.operators.stacking import union_tables_with_source
from stampbook.plans.transactions import (
    filter_card_purchases,
    deduplicate_transactions,
    parse_line_columns,
)
from stampbook.sinks.catalog import replace_table
from stampbook.sinks.files import (
    write_escaped_csv,
    write_parquet,
    write_quoted_csv,
    write_table,
)
from stampbook.sources.delimited import read_escaped_records, read_quoted_csv
from stampbook.sources.files import TABLE_SUFFIXES, read_table, get_table_suffix
from stampbook.sources.warehouse import Warehouse, filter_by_load_date
from stampbook.storage import resolve_output_path

ACTIVE_DAYS = 7

# Columns of the transaction extract, in the order the downstream consumer expects.
EXTRACT_FIELDS = (
    "transaction_id",
    "partition_dt",
    "card_no",
    "terminal_id",
    "transaction_date",
    "merch_ref",
    "form_of_pmt",
)

# CSV dialects required by downstream consumers.
RECEIVER_DIALECTS = {
    "minimal": CsvDialect("minimal", quote="'", escape="\\"),
    "all": CsvDialect("all", quote='"', escape=None),
    "none": CsvDialect("none", escape="+"),
}


def write_by_extension(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "cards",
    names: tuple[str, ...] | None = None,
    quoted: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Write a table to each of `names` under `target`, inferring the format from the extension.

    Defaults to all three formats. An unsupported extension fails the job before anything is
    written. CSV is backslash-escaped unless `quoted` is set.
    """
    names = names or tuple(table + suffix for suffix in TABLE_SUFFIXES)
    for name in names:
        get_table_suffix(name)
    df = Warehouse(spark, data_dir).read(table)

    def write_and_read(name: str) -> DataFrame:
        path = resolve_output_path(spark, target, name)
        write_table(df, path, quoted=quoted)
        return read_table(spark, path, df.schema, quoted=quoted)

    output_dfs = run_concurrently(
        spark, *[partial(write_and_read, name) for name in names]
    )
    return union_tables_with_source(dict(zip(names, output_dfs)), "target")


def write_csv_dialect(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "cards",
    name: str | None = None,
    dialect: CsvDialect = ESCAPED_DIALECT,
    target: str | None = None,
) -> DataFrame:
    """Write a table as CSV in the given dialect and return the raw records.

    `name` must end in `.csv` (the default) or `.csv.gz`.
    """
    path = resolve_output_path(spark, target, name or f"{table}.csv")
    if get_table_suffix(path) == ".parquet":
        raise ValueError(f"{name} must end in .csv or .csv.gz")
    write_table(Warehouse(spark, data_dir).read(table), path, dialect=dialect)
    return read_escaped_records(spark, path, dialect=dialect).select("record")


def write_csv_dialects(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "cards",
    target: str | None = None,
) -> DataFrame:
    """Export a table in each consumer's dialect, as `<table>_<dialect>.csv`.

    Returns the raw records as written.
    """
    write_csv = partial(write_csv_dialect, spark, data_dir, table=table, target=target)
    write_tasks = [
        partial(write_csv, name=f"{table}_{label}.csv", dialect=dialect)
        for label, dialect in RECEIVER_DIALECTS.items()
    ]
    return union_tables_with_source(
        dict(zip(RECEIVER_DIALECTS, run_concurrently(spark, *write_tasks))), "dialect"
    )


def write_csv_escaped(
    spark: SparkSession,
    data_dir: str,
    *,
    compression: str = "none",
    target: str | None = None,
) -> DataFrame:
    """Write the transaction extract as unquoted, backslash-escaped CSV; return its records."""
    extract_df = Warehouse(spark, data_dir).read("txn").select(*EXTRACT_FIELDS)
    path = resolve_output_path(spark, target, "txn_extract")
    write_escaped_csv(extract_df, path, compression=compression)
    transaction_id = (
        F.substring_index("record", ",", 1).cast("bigint").alias("transaction_id")
    )
    return read_escaped_records(spark, path).select(transaction_id, "record")


def write_csv_escaped_gzip(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the transaction extract as gzipped, backslash-escaped CSV; return its records."""
    return write_csv_escaped(spark, data_dir, compression="gzip", target=target)


def write_csv_quoted_gzip(
    spark: SparkSession, data_dir: str, *, table: str = "txn", target: str | None = None
) -> DataFrame:
    """Archive a table as gzipped, quoted CSV. Lossless except that empty strings become null."""
    df = Warehouse(spark, data_dir).read(table)
    path = resolve_output_path(spark, target, f"{table}_archive")
    write_quoted_csv(df, path, compression="gzip")
    return read_quoted_csv(spark, path, df.schema)


def write_parquet_partitioned(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "contacts",
    partition_by: tuple[str, ...] = ("snapshot_date",),
    target: str | None = None,
) -> DataFrame:
    """Write a table as Parquet, partitioned by the given columns."""
    df = Warehouse(spark, data_dir).read(table)
    return write_parquet(
        df, resolve_output_path(spark, target, table), partition_by=partition_by
    )


def write_parquet_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "cards",
    compression: str = "snappy",
    target: str | None = None,
) -> DataFrame:
    """Write a table as unpartitioned Parquet with the given compression codec."""
    df = Warehouse(spark, data_dir).read(table)
    return write_parquet(
        df, resolve_output_path(spark, target, table), compression=compression
    )


def typed_line_items(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Parse the numeric fields of line items and write the result as gzip-compressed Parquet.

    Invalid values become null and are counted in `bad_fields`.
    """
    parsed_columns = parse_line_columns()

    def count_nulls() -> Column:
        return sum(F.isnull(name).cast("int") for name in parsed_columns)

    typed_df = (
        Warehouse(spark, data_dir)
        .read("txn_detail")
        .withColumn("empty_fields", count_nulls())
        .withColumns(parsed_columns)
        .withColumn("bad_fields", count_nulls() - F.col("empty_fields"))
        .drop("empty_fields")
        .withColumnRenamed("value", "amount")
    )
    return write_parquet(
        typed_df, resolve_output_path(spark, target, "typed_lines"), compression="gzip"
    )


def active_cards(txn: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate purchases per card over the seven load dates ending on `as_of_date`."""
    recent_df = filter_by_load_date(
        txn, as_of_date - timedelta(days=ACTIVE_DAYS - 1), as_of_date
    )
    return (
        deduplicate_transactions(
            filter_card_purchases(recent_df),
            "card_no",
            "partition_dt",
            "total_txn_value",
        )
        .groupBy("card_no")
        .agg(
            F.count("*").alias("purchases"),
            total("total_txn_value").alias("amount"),
            F.max("partition_dt").alias("last_day"),
        )
        .withColumn("as_of", F.lit(as_of_date))
    )


def publish_active_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    name: str = "active_cards",
    target: str | None = None,
) -> DataFrame:
    """Publish the active cards as a catalog table, replacing its previous contents.

    Data files are written under `target` if given, otherwise under Spark's warehouse directory.
    """
    active_df = active_cards(Warehouse(spark, data_dir).read("txn"), run_day)
    return replace_table(active_df, name, target and f"{target}/{name}")
