"""Publish DataFrames as tables in the session catalog."""

from uuid import uuid4

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Create or replace a table and return it as read from the catalog.

    Data is written to a new snapshot directory under `location`, which defaults to a path in
    Spark's warehouse directory. The table location is only updated afterwards, so a failed write
    leaves the table unchanged. Nothing is deleted: old snapshots remain available to in-flight
    readers and must be cleaned up separately. An existing table with a different schema or storage
    layout is renamed to `<name>_before_<snapshot_id>`.
    """
    spark, snapshot_id = df.sparkSession, uuid4().hex
    location = (
        location or f"{spark.conf.get('spark.sql.warehouse.dir')}/_editions/{name}"
    )
    path = f"{location}/edition-{snapshot_id}"
    df.write.parquet(path)
    if spark.catalog.tableExists(name) and not _is_compatible_table(df, name):
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_before_{snapshot_id}")
    if spark.catalog.tableExists(name):
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{escaped_path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, "parquet", df.schema)
    return spark.table(name)


def _is_compatible_table(df: DataFrame, name: str) -> bool:
    """Check whether the table is unpartitioned, unbucketed Parquet with the same schema as `df`."""
    spark = df.sparkSession
    metadata = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    has_flat_layout = metadata.keys().isdisjoint(
        {"# Partition Information", "Num Buckets"}
    )
    is_parquet = metadata.get("Provider", "").lower() == "parquet"
    return has_flat_layout and is_parquet and spark.table(name).dtypes == df.dtypes
