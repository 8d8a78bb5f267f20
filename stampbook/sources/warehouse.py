"""Read the loyalty programme's warehouse tables with their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stampbook.sources.schemas import TABLE_SCHEMAS
from stampbook.storage import FileStore

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Warehouse:
    """A directory with one `<table>.parquet` per table: a file or a possibly partitioned directory.

    A `root` of `catalog:<database>` reads that database's tables from the session catalog, wherever
    they are stored, and `catalog:` uses the current database. A table listed in `names` is read
    from the catalog under the mapped name instead.
    """

    spark: SparkSession
    root: str
    names: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def catalog_name(self, table: str) -> str | None:
        """Return the table's name in the catalog, or None if it is read from its `path`."""
        if table in self.names or not self.root.startswith(CATALOG_PREFIX):
            return self.names.get(table)
        return ".".join(filter(None, [self.root.removeprefix(CATALOG_PREFIX), table]))

    def exists(self, table: str) -> bool:
        if name := self.catalog_name(table):
            return self.spark.catalog.tableExists(name)
        return FileStore(self.spark, self.root).exists(self.path(table))

    def read(self, table: str) -> DataFrame:
        if name := self.catalog_name(table):
            return self.conformed(self.spark.table(name), table)
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    @staticmethod
    def conformed(df: DataFrame, table: str) -> DataFrame:
        """Select, order and cast columns to match the declared schema of `table`."""
        schema = DataType.fromDDL(TABLE_SCHEMAS[table])
        return df.select(
            *[F.col(c.name).cast(c.dataType).alias(c.name) for c in schema]
        )

    def snapshot(self, table: str, snapshot_date: date) -> DataFrame:
        """Return the table's snapshot for exactly this date, or no rows if there is none."""
        return self.read(table).where(F.col("snapshot_date") == snapshot_date)

    def loads(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Return the transactions loaded within an inclusive date range."""
        return filter_by_load_date(self.read("txn"), first_day, last_day)

    def sql(
        self, statement: str, parameters: dict[str, Any] | None = None
    ) -> DataFrame:
        """Run Spark SQL against the warehouse tables, with `:name` as a named parameter.

        Referenced tables are registered as temporary views in the session. Parameters are bound
        as values and never interpolated into the SQL.
        """
        for table in TABLE_SCHEMAS:
            needs_view = (
                table in statement.lower() and self.catalog_name(table) != table
            )
            if needs_view and self.exists(table):
                self.read(table).createOrReplaceTempView(table)
        return self.spark.sql(statement, args=parameters or {})


def filter_by_load_date(
    txn_df: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter to an inclusive date range directly on the partition column, for partition pruning."""
    if first_day is not None:
        txn_df = txn_df.where(F.col("partition_dt") >= first_day)
    if last_day is not None:
        txn_df = txn_df.where(F.col("partition_dt") <= last_day)
    return txn_df


def filter_by_id_range(
    df: DataFrame, from_id: int | None, before_id: int | None
) -> DataFrame:
    """Filter to transaction ids in `[from_id, before_id)`. None leaves that side unbounded."""
    if from_id is not None:
        df = df.where(F.col("transaction_id") >= from_id)
    if before_id is not None:
        df = df.where(F.col("transaction_id") < before_id)
    return df
