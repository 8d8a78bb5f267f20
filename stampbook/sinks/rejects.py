"""Quarantine invalid input rows so that they are never dropped silently."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stampbook.concurrency import run_concurrently
from stampbook.errors import RejectedRowsError
from stampbook.functions.numbers import is_malformed_card
from stampbook.storage import new_scratch_path

log = logging.getLogger(__name__)


class RejectsWriter:
    """Write a run's data quality issues to one Parquet table per issue type and log row counts.

    In strict mode, any quarantined rows fail the job. They are written before the error is raised
    so that the cause can be investigated.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, strict: bool = False
    ):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "rejects")
        self.strict = strict

    def report(self, name: str, df: DataFrame) -> int:
        """Write rows with non-fatal data quality issues and return the row count."""
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(f"{self.folder}/{name}", mode="overwrite")
        row_count = observation.get["rows"]
        if row_count:
            log.warning("%d rows written to %s/%s", row_count, self.folder, name)
        return row_count

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Write rejected rows. In strict mode, raise `RejectedRowsError` if there are any."""
        row_count = self.report(name, df)
        if row_count and self.strict:
            raise RejectedRowsError(
                f"{row_count} rows were rejected; see {self.folder}/{name}"
            )

    def quarantine_malformed_cards(self, **tables: DataFrame) -> None:
        """Quarantine each table's rows with a malformed `card_no`, keeping all columns."""
        checks = [
            partial(
                self.quarantine,
                f"malformed_cards/{table}",
                df.where(is_malformed_card()),
            )
            for table, df in tables.items()
        ]
        run_concurrently(self.spark, *checks)
