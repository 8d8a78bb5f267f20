"""Maintain the table of transaction amounts with partner corrections applied.

The table is stored as two datasets in one directory. `originals` is written once. `corrections`
holds the highest-precedence correction per transaction, so a merge writes only what it changes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.operators.ranking import first_per_key
from stampbook.plans.landing.loading import (
    INBOX,
    load_correction_records,
    list_landed_objects,
)
from stampbook.plans.transactions import deduplicate_transactions
from stampbook.sinks.incremental import IncrementalTable
from stampbook.sinks.rejects import RejectsWriter
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize, new_scratch_path

# A transaction's corrections are sorted by these columns, descending, and the first is applied.
PRECEDENCE_COLUMNS = ("modified_at", "object_key", "line_no", "is_void", "amount")


def is_valid_correction() -> Column:
    """Check that a record voids a transaction or sets its amount. A null action means `amend`."""
    action = F.coalesce("action", F.lit("amend"))
    sets_amount = action.isin("amend", "add") & F.isnotnull("amount")
    return F.isnotnull("transaction_id") & ((action == "void") | sets_amount)


def validate_corrections(objects: DataFrame, rejects: RejectsWriter) -> DataFrame:
    """Return the transaction ID and `PRECEDENCE_COLUMNS` of each valid record.

    Invalid records are quarantined with their object key.
    """
    records = materialize(load_correction_records(objects, rejects))
    rejects.quarantine("invalid_corrections", records.where(~is_valid_correction()))
    valid_records = records.where(is_valid_correction())
    with_void_flag = valid_records.withColumn(
        "is_void", F.col("action").eqNullSafe("void")
    )
    return with_void_flag.select("transaction_id", *PRECEDENCE_COLUMNS)


def last_corrections(corrections: DataFrame) -> DataFrame:
    return first_per_key(
        corrections, ["transaction_id"], [F.desc(name) for name in PRECEDENCE_COLUMNS]
    )


@dataclass(frozen=True)
class CorrectedAmountsTable:
    """A table of corrected transaction amounts, stored at `path`."""

    spark: SparkSession
    path: str

    @property
    def _originals(self) -> IncrementalTable:
        schema = "transaction_id bigint, original double"
        return IncrementalTable(self.spark, f"{self.path}/originals", schema)

    @property
    def _corrections(self) -> IncrementalTable:
        schema = """
            transaction_id bigint, modified_at timestamp_ntz, object_key string, line_no bigint,
            is_void boolean, amount double
        """
        return IncrementalTable(
            self.spark, f"{self.path}/corrections", schema, last_corrections
        )

    def create_if_absent(self, txn: DataFrame) -> None:
        self._originals.commit(
            deduplicate_transactions(txn, F.col("total_txn_value").alias("original")), 0
        )

    def merge(self, corrections: DataFrame) -> None:
        """Upsert corrections. Precedence is stored, so replayed or superseded ones are no-ops."""
        table = self._corrections
        table.commit(corrections, (table.version() or 0) + 1)

    def read(self) -> DataFrame:
        is_uncorrected = F.isnull("object_key")
        change_type = F.when(F.col("existed"), "updated").otherwise("inserted")
        state = F.when(is_uncorrected, "original").otherwise(change_type)
        return (
            self._originals.read()
            .withColumn("existed", F.lit(True))
            .join(self._corrections.read(), "transaction_id", "full")
            .where(is_uncorrected | ~F.col("is_void"))
            .select(
                "transaction_id",
                F.coalesce("amount", "original").alias("amount"),
                state.alias("state"),
                "object_key",
            )
        )


def correction_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = INBOX,
    store: str | None = None,
    target: str | None = None,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge partner corrections into the amounts table as updates, inserts and deletes.

    A new table is initialized from the warehouse's transactions. Invalid records are quarantined
    with their object key; with `strict`, they fail the job before the table is modified. Returns
    the full table.
    """
    warehouse = Warehouse(spark, data_dir)
    rejects = RejectsWriter(spark, rejects_dir, strict)
    corrections = validate_corrections(
        list_landed_objects(warehouse, store, prefix), rejects
    )
    amounts_table = CorrectedAmountsTable(
        spark, target or new_scratch_path(spark, "amounts")
    )
    amounts_table.create_if_absent(warehouse.read("txn"))
    amounts_table.merge(corrections)
    return amounts_table.read()
