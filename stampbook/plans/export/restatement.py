"""Build the restatement feed of records that partners corrected after delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE, VIRTUAL_TERMINALS
from stampbook.operators.joins import Lookup
from stampbook.plans.export.dimensions import Dimensions
from stampbook.plans.export.documents import (
    EXPORT_SCHEMA,
    FEED,
    build_nested_documents,
    render,
)
from stampbook.plans.export.markers import filter_delivered_batches
from stampbook.plans.landing.corrections import last_corrections, validate_corrections
from stampbook.plans.landing.loading import INBOX, list_landed_objects
from stampbook.plans.transactions import is_purchase
from stampbook.sinks.deliveries import MARKER_NAME
from stampbook.sinks.files import write_escaped_csv
from stampbook.sinks.rejects import RejectsWriter
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize, resolve_output_path

FEED_FOLDER = "restatements"


def export_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    hierarchy_day: date | None = None,
    excluded_terminals: tuple[str, ...] = VIRTUAL_TERMINALS,
    prefix: str = INBOX,
    store: str | None = None,
    target: str | None = None,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export the delivered records that a correction voided or whose amount it changed.

    A day counts as delivered if its completion marker is in the outbound listing. Each record
    includes its `change` type, its `previous_amount` and the correction's source file, and otherwise
    matches the delivered record. The feed overwrites `<target>/restatements` in the consumer's CSV
    format. Invalid corrections and undecodable files are reported under `rejects_dir`, or fail the
    job if `strict` is set.
    """
    warehouse = Warehouse(spark, data_dir)
    rejects = RejectsWriter(spark, rejects_dir, strict)
    corrections = last_corrections(
        validate_corrections(list_landed_objects(warehouse, store, prefix), rejects)
    ).select(
        "transaction_id", "is_void", "object_key", F.col("amount").alias("corrected")
    )
    batches = filter_delivered_batches(warehouse.read("export_listing"), [FEED])
    delivered_days = (
        batches.where(F.col("file_name") == MARKER_NAME)
        .select("day")
        .distinct()
        .collect()
    )
    is_delivered = (
        F.col("partition_dt").isin([day for (day,) in delivered_days]) & is_purchase()
    )

    # Rebuild and render documents only for the few purchases that changed.
    is_void = F.col("is_void")
    corrected_amount = F.col("corrected")
    changed_purchases = (
        Lookup.store(corrections, ["transaction_id"])
        .attach(warehouse.read("txn").where(is_delivered), "inner")
        .where(is_void | ~corrected_amount.eqNullSafe(F.col("total_txn_value")))
    )
    dimensions = Dimensions.read(
        warehouse, snapshot_day, hierarchy_day, excluded_terminals
    )
    documents = build_nested_documents(
        materialize(changed_purchases), warehouse.read("txn_detail"), dimensions
    )
    restatements = materialize(
        render(documents, "is_void", "corrected", "object_key")
        .withColumns(
            {
                "previous_amount": F.col("amount"),
                "amount": F.when(~is_void, corrected_amount),
            }
        )
        .select(
            F.col("partition_dt").alias("export_date"),
            "transaction_id",
            F.when(is_void, "void").otherwise("amend").alias("change"),
            "previous_amount",
            "object_key",
            *EXPORT_SCHEMA.names,
        )
    )
    write_escaped_csv(restatements, resolve_output_path(spark, target, FEED_FOLDER))
    return restatements
