"""Nightly job that runs the campaign and export deliveries from the session's catalog tables."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE, VIRTUAL_TERMINALS
from stampbook.functions.escaping import unescape_quotes
from stampbook.plans.campaign.delivery import FILE_NAME, deliver_first_purchases
from stampbook.plans.campaign.rules import DEFAULT_RULES, CampaignRules
from stampbook.plans.export.batches import BATCH_WIDTH, FEED_FOLDER, deliver_export
from stampbook.plans.export.dimensions import Dimensions
from stampbook.plans.export.documents import EXPORT_SCHEMA, validate_and_render_export
from stampbook.sinks.rejects import RejectsWriter
from stampbook.sources.delimited import read_escaped_csv
from stampbook.sources.warehouse import CATALOG_PREFIX, Warehouse
from stampbook.storage import new_scratch_path


def nightly_deliveries(
    spark: SparkSession,
    database: str,
    *,
    run_day: date = DEFAULT_RUN_DATE,
    snapshot_day: date | None = None,
    hierarchy_day: date | None = None,
    excluded_terminals: tuple[str, ...] = VIRTUAL_TERMINALS,
    table_names: Mapping[str, str] | None = None,
    rules: CampaignRules = DEFAULT_RULES,
    batch_width: int = BATCH_WIDTH,
    target: str | None = None,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Deliver the run day's first purchases and the previous day's export, and log each record.

    Tables are read by name from `database` unless overridden in `table_names`. By default the
    dimensions use the export day's snapshots and the merchant hierarchy uses the run day's.
    Malformed card numbers are reported under `rejects_dir`. If `strict` is set they fail the job
    before anything is delivered, as a missing table always does. The returned log is read back from
    the delivered files.
    """
    warehouse = Warehouse(spark, CATALOG_PREFIX + database, table_names or {})
    target = target or new_scratch_path(spark, "outbound")
    rejects_dir = rejects_dir or new_scratch_path(spark, "rejects")
    export_day = run_day - timedelta(days=1)
    dimensions = Dimensions.read(
        warehouse,
        snapshot_day or export_day,
        hierarchy_day or run_day,
        excluded_terminals,
    )
    txn = warehouse.loads(export_day, export_day)
    export_rejects = RejectsWriter(spark, f"{rejects_dir}/export", strict)
    records = validate_and_render_export(warehouse, txn, dimensions, export_rejects)

    campaign_rejects = RejectsWriter(spark, f"{rejects_dir}/campaign", strict)
    first_purchases = deliver_first_purchases(
        warehouse, run_day, rules, target, campaign_rejects
    )
    root = f"{target}/{FEED_FOLDER}"
    partition_paths = deliver_export(
        records, txn, export_day, export_day, root, batch_width
    )

    object_key = f"{run_day}/{FILE_NAME}"
    campaign_log = read_escaped_csv(
        spark, f"{target}/{object_key}", first_purchases.schema
    ).select(
        F.lit(object_key).alias("object_key"),
        "transaction_id",
        "card_no",
        F.col("total_txn_value").alias("amount"),
    )
    return _read_export_log(spark, partition_paths).unionByName(
        campaign_log, allowMissingColumns=True
    )


def _read_export_log(spark: SparkSession, partition_paths: list[str]) -> DataFrame:
    object_key = F.concat(
        F.lit(f"{FEED_FOLDER}/"), F.substring_index("file_path", "/", -4)
    )
    transaction_id = F.get_json_object(unescape_quotes("gateway"), "$.transactionId")
    return read_escaped_csv(
        spark, partition_paths, EXPORT_SCHEMA, with_paths=True
    ).select(
        object_key.alias("object_key"),
        transaction_id.cast("bigint").alias("transaction_id"),
        F.col("cardId").alias("card_no"),
        "amount",
        F.get_json_object(unescape_quotes("user"), "$.id").alias("user_id"),
        F.coalesce("partner", F.lit("")).alias("partner"),
        "latitude",
        "longitude",
        F.json_array_length(unescape_quotes("products"))
        .cast("bigint")
        .alias("item_count"),
    )
