"""Field-level data quality checks: card number validity and embedded commas in text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.numbers import card_number
from stampbook.functions.text import delivery_text
from stampbook.operators.cleaning import find_cells_with_commas
from stampbook.operators.stacking import union_tables_with_source
from stampbook.sinks.rejects import RejectsWriter
from stampbook.sources.warehouse import Warehouse

CARD_TABLES = ("txn", "cards", "contacts")


def card_number_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    rejects_dir: str | None = None,
    strict: bool = False
) -> DataFrame:
    """Count each table's card numbers by status: clean, repaired, malformed or null.

    A repaired number had padding or leading zeros. Malformed rows are quarantined per table with
    all their columns; with `strict`, any malformed row fails the job.
    """
    dfs_by_table = {name: Warehouse(spark, data_dir).read(name) for name in CARD_TABLES}
    RejectsWriter(spark, rejects_dir, strict).quarantine_malformed_cards(**dfs_by_table)
    status = (
        F.when(F.isnull("card_no"), "null")
        .when(F.isnull("card"), "malformed")
        .when(F.col("card_no") == F.col("card").cast("string"), "clean")
        .otherwise("repaired")
    )
    return (
        union_tables_with_source(
            {name: df.select("card_no") for name, df in dfs_by_table.items()}
        )
        .groupBy("source_table", "card_no")
        .count()
        .withColumn("card", card_number())
        .groupBy("source_table", status.alias("status"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("card_no").alias("spellings"),
            F.count_distinct("card").alias("cards"),
        )
    )


def delimiter_audit(
    spark: SparkSession, data_dir: str, *, tables: tuple[str, ...] = CARD_TABLES
) -> DataFrame:
    """Report every distinct string value whose commas would break an unquoted CSV export."""
    warehouse = Warehouse(spark, data_dir)
    return (
        union_tables_with_source(
            {name: find_cells_with_commas(warehouse.read(name)) for name in tables}
        )
        .groupBy("source_table", "column_name", "cell_value")
        .agg(
            delivery_text("cell_value").alias("cleaned_value"),
            F.count("*").alias("occurrences"),
        )
    )
