"""Audits of object store contents, to run before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stampbook.functions.dates import detect_date_format, parse_date
from stampbook.functions.keys import (
    batch_number,
    extract_file_name,
    extract_folder,
    partition_date,
)
from stampbook.operators.stacking import union_tables_with_source
from stampbook.plans.landing.loading import (
    INBOX,
    list_landed_objects,
    filter_supported_files,
)
from stampbook.sources.objects import list_objects, filter_by_prefix
from stampbook.sources.records import (
    ANY_FORMAT,
    TextFiles,
    infer_format_from_suffix,
    count_records_per_file,
)
from stampbook.sources.warehouse import Warehouse


def file_inventory(
    spark: SparkSession, data_dir: str, *, prefix: str = "", store: str | None = None
) -> DataFrame:
    """List the export and landing stores, with folder, date and batch parsed from each key.

    If `store` is given, that location is listed instead.
    """
    if store is None:
        warehouse = Warehouse(spark, data_dir)
        size_bytes = F.octet_length("body").cast("bigint").alias("size_bytes")
        listings = {
            "export": warehouse.read("export_listing"),
            "landing": warehouse.read("landing_files").select(
                "object_key", size_bytes, "modified_at"
            ),
        }
    else:
        listings = {store: list_objects(spark, store, prefix)}
    return filter_by_prefix(union_tables_with_source(listings, "store"), prefix).select(
        "store",
        "object_key",
        extract_folder("object_key").alias("folder"),
        extract_file_name("object_key").alias("file_name"),
        "size_bytes",
        "modified_at",
        partition_date("object_key").alias("partition_date"),
        batch_number("object_key").alias("batch_no"),
    )


def landing_file_audit(
    spark: SparkSession, data_dir: str, *, prefix: str = "", store: str | None = None
) -> DataFrame:
    """Detect each inbound object's format and check that it matches the suffix and is readable.

    `record_count` uses the detected format, and is null if the object cannot be fully decoded.
    """
    objects = list_landed_objects(Warehouse(spark, data_dir), store, prefix)
    detected_format = F.when(F.col("size_bytes") == 0, "empty").otherwise(
        F.col("format")
    )
    return count_records_per_file(
        objects.withColumn("format", F.lit(ANY_FORMAT))
    ).select(
        "object_key",
        detected_format.alias("content"),
        "size_bytes",
        detected_format.eqNullSafe(infer_format_from_suffix()).alias("name_agrees"),
        "record_count",
    )


def read_csv_inferred_schema(
    spark: SparkSession, data_dir: str, *, prefix: str = INBOX, store: str | None = None
) -> DataFrame:
    """Infer each CSV file's column types from all its records to expose schema drift."""
    objects = list_landed_objects(Warehouse(spark, data_dir), store, prefix)
    return TextFiles.decode(filter_supported_files(objects, ".csv")).column_profiles()


def parse_format_dates(
    spark: SparkSession, data_dir: str, *, prefix: str = INBOX, store: str | None = None
) -> DataFrame:
    """Parse each distinct booking date in partner files and normalize it to ISO format.

    Unparseable text and nonexistent dates get the style `invalid`; they never roll over or raise.
    """
    objects = list_landed_objects(Warehouse(spark, data_dir), store, prefix)
    date_style = F.when(F.isnull("booked_date"), "invalid").otherwise(
        detect_date_format("booked_on")
    )
    return (
        TextFiles.decode(filter_supported_files(objects), ["booked_on"])
        .records({"booked_on": StringType()})
        .where(F.isnotnull("booked_on"))
        .groupBy("booked_on")
        .agg(F.count("*").alias("record_count"))
        .withColumn("booked_date", parse_date("booked_on"))
        .select(
            "booked_on",
            date_style.alias("style"),
            "booked_date",
            F.col("booked_date").cast("string").alias("iso_text"),
            "record_count",
        )
    )
