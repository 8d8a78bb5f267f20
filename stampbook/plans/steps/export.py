"""Steps that transform headers and lines into the export, across all load dates."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.escaping import (
    escape_quotes,
    to_compact_json,
    with_shortest_doubles,
)
from stampbook.functions.numbers import floor_divide, or_zero
from stampbook.operators.stacking import union_tables_with_source
from stampbook.plans.export.batches import BATCH_WIDTH
from stampbook.plans.export.dimensions import Dimensions
from stampbook.plans.export.documents import (
    FEED,
    HEADER_NAMES,
    aggregate_basket_items,
    build_header_structs,
    build_item_struct,
    build_nested_documents,
    build_purchase_headers,
)
from stampbook.plans.export.markers import filter_delivered_batches
from stampbook.plans.transactions import (
    find_headers_without_lines,
    join_lines_to_headers,
    deduplicate_transactions,
    purchases,
    parse_line_columns,
)
from stampbook.sources.warehouse import Warehouse, filter_by_id_range


def filter_key_range(
    spark: SparkSession, data_dir: str, *, parts: int = 3
) -> DataFrame:
    """Split all purchases into half-open id ranges that can be exported in parallel."""
    txn = Warehouse(spark, data_dir).read("txn")
    min_id, max_id = txn.agg(
        *[or_zero(agg_fn("transaction_id")) for agg_fn in (F.min, F.max)]
    ).first()
    boundaries = [
        min_id + (max_id + 1 - min_id) * part // parts for part in range(1, parts)
    ]
    purchases_by_range = {
        range_no: deduplicate_transactions(
            purchases(filter_by_id_range(txn, from_id, before_id)), "partition_dt"
        )
        for range_no, (from_id, before_id) in enumerate(
            pairwise([None, *boundaries, None])
        )
    }
    return union_tables_with_source(purchases_by_range, "range_no")


def skip_empty_batch(
    spark: SparkSession, data_dir: str, *, batch_width: int = BATCH_WIDTH
) -> DataFrame:
    """List each day's batches, with the number of empty batches skipped before each one."""
    batch = floor_divide("transaction_id", batch_width).alias("batch")
    by_day = Window.partitionBy("partition_dt")
    skipped_count = F.col("batch") - F.lag("batch").over(by_day.orderBy("batch")) - 1
    return (
        deduplicate_transactions(
            purchases(Warehouse(spark, data_dir).read("txn")), "partition_dt"
        )
        .groupBy("partition_dt", batch)
        .agg(F.count("*").alias("purchases"))
        .select(
            "partition_dt",
            (F.max("batch").over(by_day) - F.col("batch")).alias("batch_no"),
            "purchases",
            or_zero(skipped_count).alias("skipped_before"),
        )
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the exported header columns from every purchase row, including duplicates."""
    purchases_df = purchases(Warehouse(spark, data_dir).read("txn"))
    return purchases_df.select("transaction_id", *HEADER_NAMES)


def distinct_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported header columns of each purchase, with duplicate rows removed."""
    return project_columns(spark, data_dir).distinct()


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the purchase header columns to match the downstream schema."""
    return distinct_headers(spark, data_dir).withColumnsRenamed(HEADER_NAMES)


def constant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's type code with the constant `type` used in the export."""
    purchases_df = purchases(Warehouse(spark, data_dir).read("txn"))
    return deduplicate_transactions(purchases_df, "tx_type_code").withColumn(
        "type", F.lit(FEED)
    )


def join_header_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join purchases to their raw lines. A purchase without lines appears once, with nulls."""
    warehouse = Warehouse(spark, data_dir)
    txn = warehouse.read("txn")
    lines = warehouse.read("txn_detail")
    headers = purchases(txn).select("transaction_id", "partition_dt")
    unmatched_headers = find_headers_without_lines(lines, headers, txn)
    return unmatched_headers.unionByName(
        join_lines_to_headers(lines, headers, txn), allowMissingColumns=True
    )


def join_lookups(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count each purchase's header copies and lookup matches, all of which fan out its items.

    `group_matches` is summed over all lines of the purchase.
    """
    warehouse = Warehouse(spark, data_dir)
    dimensions = Dimensions.read(warehouse, snapshot_day)
    lines = warehouse.read("txn_detail").withColumns(parse_line_columns())
    matches_by_txn = dimensions.by_group.attach(lines, "inner").groupBy(
        "transaction_id"
    )
    count_columns = ["copies", "contact_matches", "outlet_matches", "group_matches"]
    return (
        build_purchase_headers(warehouse.read("txn"), dimensions)
        .join(
            matches_by_txn.agg(F.sum("group_matches").alias("group_matches")),
            "transaction_id",
            "left",
        )
        .select("transaction_id", "card_no", "terminal_id", *count_columns)
        .fillna(0, count_columns)
    )


def group_max(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the exported identity for each card, taken as the maximum over its contact rows."""
    users = Dimensions.read(Warehouse(spark, data_dir), snapshot_day).by_card.rows
    return users.select("card_no", "user.*", "contact_matches")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line to an export item, using defaults for missing or unparseable values."""
    lines = (
        Warehouse(spark, data_dir).read("txn_detail").withColumns(parse_line_columns())
    )
    return lines.withColumn("item", build_item_struct()).select(
        "transaction_id", "item.*"
    )


def collect_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each transaction's product codes, quantities and amounts into parallel arrays."""
    items = F.sort_array(F.collect_list(F.struct("productCode", "quantity", "amount")))
    return (
        fill_defaults(spark, data_dir)
        .where(F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(items.alias("items"))
        .select("transaction_id", "items.productCode", "items.quantity", "items.amount")
    )


def build_item_array(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build a sorted item array for each transaction with lines. Items repeat per group match."""
    warehouse = Warehouse(spark, data_dir)
    lines = warehouse.read("txn_detail").where(F.isnotnull("transaction_id"))
    return aggregate_basket_items(
        lines, Dimensions.read(warehouse, snapshot_day).by_group
    )


def join_aggregates_back(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each purchase header joined to its exported items."""
    warehouse = Warehouse(spark, data_dir)
    dimensions = Dimensions.read(warehouse, snapshot_day)
    return build_nested_documents(
        warehouse.read("txn"), warehouse.read("txn_detail"), dimensions
    ).select("transaction_id", "partition_dt", "card_no", "total_txn_value", "products")


def build_structs(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each purchase's user, gateway and points as typed structs."""
    structs = build_header_structs()
    headers = _read_purchase_headers(Warehouse(spark, data_dir), snapshot_day)
    return headers.withColumns(structs).select("transaction_id", *structs)


def encode_json(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Serialise each purchase's user, gateway and points structs to JSON."""
    structs = build_structs(spark, data_dir, snapshot_day=snapshot_day)
    encoded = structs.withColumns(
        {name: to_compact_json(name) for name in build_header_structs()}
    )
    return encoded.withColumns(
        {name: with_shortest_doubles(name) for name in build_header_structs()}
    )


def escape_json_quotes(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the JSON columns as exported, with double quotes backslash-escaped."""
    encoded = encode_json(spark, data_dir, snapshot_day=snapshot_day)
    return encoded.withColumns(
        {name: escape_quotes(name) for name in build_header_structs()}
    )


def parse_partition_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed directory, date and file name of each outbound file considered delivered."""
    listing = Warehouse(spark, data_dir).read("export_listing")
    return filter_delivered_batches(listing).select(
        "root", "day", "file_name", "size_bytes"
    )


def _read_purchase_headers(warehouse: Warehouse, snapshot_day: date) -> DataFrame:
    return build_purchase_headers(
        warehouse.read("txn"), Dimensions.read(warehouse, snapshot_day)
    )
