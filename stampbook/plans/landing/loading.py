"""Load records from inbound files, regardless of format and column order.

Every reader lists undecodable files under `rejects_dir`, and fails on them if `strict` is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from stampbook.concurrency import run_concurrently
from stampbook.sinks.rejects import RejectsWriter
from stampbook.sources.decoding import GZIP, PARQUET
from stampbook.sources.objects import list_objects_with_locations, filter_by_prefix
from stampbook.sources.records import (
    ANY_CSV,
    MAX_COLUMNS,
    SUFFIX_FORMATS,
    ParquetFiles,
    TextFiles,
    infer_format_from_suffix,
    read_with_inferred_schema,
)
from stampbook.sources.warehouse import Warehouse

INBOX = "inbox"
LEGACY_PREFIX = "legacy/"
UNDECODABLE_REPORT_NAME = "undecodable_objects"

# Schema of a correction record. A file may contain any subset of these fields, in any order.
CORRECTION_FIELDS = {
    "line_no": LongType(),
    "transaction_id": LongType(),
    "card_no": StringType(),
    "amount": DoubleType(),
    "booked_on": StringType(),
    "note": StringType(),
    "action": StringType(),
    "clerk": LongType(),
}
LEGACY_FIELDS = (
    "line_no",
    "transaction_id",
    "card_no",
    "amount",
    "booked_on",
    "note",
    "action",
)


def list_landed_objects(
    warehouse: Warehouse, store: str | None, prefix: str
) -> DataFrame:
    """List objects whose key starts with `prefix`, each with either its `body` or `location`."""
    if store is None:
        return with_size_bytes(
            filter_by_prefix(warehouse.read("landing_files"), prefix)
        )
    return list_objects_with_locations(warehouse.spark, store, prefix)


def with_size_bytes(objects: DataFrame) -> DataFrame:
    return objects.withColumn("size_bytes", F.octet_length("body").cast("bigint"))


def filter_supported_files(objects: DataFrame, suffix: str = "") -> DataFrame:
    """Return objects whose key ends in `suffix` and identifies a supported `format`."""
    files = objects.withColumn("format", infer_format_from_suffix())
    return files.where(F.isnotnull("format") & F.col("object_key").endswith(suffix))


def decode_corrections(objects: DataFrame) -> TextFiles:
    return TextFiles.decode(filter_supported_files(objects), list(CORRECTION_FIELDS))


def parse_correction_records(files: TextFiles) -> DataFrame:
    """Return each record's `object_key` and `modified_at`, followed by its `CORRECTION_FIELDS`."""
    return files.records(CORRECTION_FIELDS, ["object_key", "modified_at"])


def load_correction_records(objects: DataFrame, rejects: RejectsWriter) -> DataFrame:
    """Load correction records from `objects`, reporting skipped and undecodable files."""
    files, _ = run_concurrently(
        rejects.spark,
        lambda: decode_corrections(objects),
        lambda: _report_skipped(objects, rejects),
    )
    records, _ = run_concurrently(
        rejects.spark,
        lambda: parse_correction_records(files),
        lambda: rejects.quarantine(UNDECODABLE_REPORT_NAME, files.undecodable),
    )
    return records


def read_prefix(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = INBOX,
    store: str | None = None,
    infer_columns: bool = False,
    max_columns: int | None = MAX_COLUMNS,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load every CSV, gzipped CSV and Parquet object under a prefix, aligned by column name.

    If `prefix` exactly matches a file's key, only that file is read. The result has the correction
    schema or, with `infer_columns`, the union of all files' columns. An inferred schema wider than
    `max_columns` suggests missing headers and is rejected. Objects with other suffixes are
    reported as skipped.
    """
    objects = _filter_by_key_or_prefix(Warehouse(spark, data_dir), store, prefix)
    rejects = RejectsWriter(spark, rejects_dir, strict)
    if not infer_columns:
        return load_correction_records(objects, rejects).drop("modified_at")
    _report_skipped(objects, rejects)
    files = filter_supported_files(objects)
    is_parquet = F.col("format") == PARQUET
    text_files = TextFiles.decode(files.where(~is_parquet))
    parquet_files = ParquetFiles.decode(files.where(is_parquet), max_columns)
    rejects.quarantine(
        UNDECODABLE_REPORT_NAME, text_files.undecodable.union(parquet_files.undecodable)
    )
    return read_with_inferred_schema(text_files, parquet_files, max_columns=max_columns)


def read_csv_detect_gzip(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = LEGACY_PREFIX,
    store: str | None = None,
    fields: tuple[str, ...] = LEGACY_FIELDS,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read CSV objects as string columns, detecting gzip from the content rather than the name."""
    objects = list_landed_objects(Warehouse(spark, data_dir), store, prefix)
    files = TextFiles.decode(objects.withColumn("format", F.lit(ANY_CSV)))
    RejectsWriter(spark, rejects_dir, strict).quarantine(
        UNDECODABLE_REPORT_NAME, files.undecodable
    )
    with_gzip_flag = files.with_file_column("was_gzip", F.col("format") == GZIP)
    return with_gzip_flag.records(
        dict.fromkeys(fields, StringType()), ["object_key", "was_gzip"]
    )


def read_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = INBOX,
    store: str | None = None,
    max_columns: int | None = MAX_COLUMNS,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the `.csv` objects under a prefix, inferring the schema from all of them."""
    files = filter_supported_files(
        _filter_by_key_or_prefix(Warehouse(spark, data_dir), store, prefix), ".csv"
    )
    return _read_with_inferred_schema(
        TextFiles.decode(files), max_columns, RejectsWriter(spark, rejects_dir, strict)
    )


def read_csv_gzip(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = INBOX,
    store: str | None = None,
    max_columns: int | None = MAX_COLUMNS,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the `.csv.gz` objects under a prefix, inferring the schema from all of them."""
    files = filter_supported_files(
        _filter_by_key_or_prefix(Warehouse(spark, data_dir), store, prefix), ".csv.gz"
    )
    return _read_with_inferred_schema(
        TextFiles.decode(files), max_columns, RejectsWriter(spark, rejects_dir, strict)
    )


def read_parquet(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = INBOX,
    store: str | None = None,
    max_columns: int | None = MAX_COLUMNS,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read one `.parquet` object, or all under a prefix, merging their schemas.

    Columns are aligned by name and are null where a file lacks them. Nested, decimal and binary
    types are preserved; a column is cast to string only if its types conflict between files.
    """
    files = filter_supported_files(
        _filter_by_key_or_prefix(Warehouse(spark, data_dir), store, prefix), ".parquet"
    )
    decoded = ParquetFiles.decode(files, max_columns)
    return _read_with_inferred_schema(
        decoded, max_columns, RejectsWriter(spark, rejects_dir, strict)
    )


def _filter_by_key_or_prefix(
    warehouse: Warehouse, store: str | None, prefix: str
) -> DataFrame:
    objects = list_landed_objects(warehouse, store, prefix)
    exact_match = objects.where(F.col("object_key") == prefix)
    is_object_key = prefix.endswith(tuple(SUFFIX_FORMATS)) and not exact_match.isEmpty()
    return exact_match if is_object_key else objects


def _report_skipped(objects: DataFrame, rejects: RejectsWriter) -> None:
    skipped = objects.where(F.isnull(infer_format_from_suffix())).select("object_key")
    rejects.report("skipped_objects", skipped)


def _read_with_inferred_schema(
    files: TextFiles | ParquetFiles, max_columns: int | None, rejects: RejectsWriter
) -> DataFrame:
    rejects.quarantine(UNDECODABLE_REPORT_NAME, files.undecodable)
    return read_with_inferred_schema(files, max_columns=max_columns)
