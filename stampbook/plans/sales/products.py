"""Line-level fact table and product and category sales reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.dates import trunc_to_week
from stampbook.functions.numbers import number, or_zero, total, whole_number
from stampbook.operators.joins import Lookup
from stampbook.operators.quantiles import compute_medians
from stampbook.operators.ranking import first_per_key, top_n_per_key
from stampbook.plans.export.dimensions import GROUP_LABELS, build_group_dimension
from stampbook.plans.merchants.sites import build_site_lookup
from stampbook.plans.transactions import line_points, join_lines_to_headers, purchases
from stampbook.sinks.files import write_parquet
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize, resolve_output_path


def parse_sales_lines(txn_detail: DataFrame) -> DataFrame:
    """Return basket lines with their codes, `amount` and `points` parsed as numbers."""
    return txn_detail.select(
        "transaction_id",
        whole_number("product_code").alias("product_code"),
        whole_number("group_code").alias("group_code"),
        "qty",
        number("value").alias("amount"),
        line_points().alias("points"),
    )


def build_label_lookup(warehouse: Warehouse, snapshot_day: date) -> Lookup:
    """Build a lookup of `GROUP_LABELS` by `group_code`.

    Duplicate codes are resolved by keeping the row whose labels sort first, with nulls last.
    """
    groups = build_group_dimension(warehouse.snapshot("product_groups", snapshot_day))
    sort_order = [F.asc_nulls_last(name) for name in GROUP_LABELS]
    labels = first_per_key(groups, ["group_code"], sort_order)
    return Lookup.measure(labels, ["group_code"], bound=groups)


def enriched_line_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    target: str | None = None
) -> DataFrame:
    """Write purchase lines enriched with card, site and group labels, partitioned by load date.

    The lookup joins never duplicate or drop lines. A rerun overwrites the table.
    """
    warehouse = Warehouse(spark, data_dir)
    txn = warehouse.read("txn")
    with_site = build_site_lookup(warehouse, snapshot_day).attach(purchases(txn))
    headers = with_site.select(
        "transaction_id", "partition_dt", "card_no", "partner_id", "outlet_id"
    )
    lines = join_lines_to_headers(
        parse_sales_lines(warehouse.read("txn_detail")), headers, txn
    )
    facts = (
        build_label_lookup(warehouse, snapshot_day)
        .attach(lines)
        .select(
            *headers.columns,
            "product_code",
            "group_code",
            *GROUP_LABELS,
            "qty",
            "amount"
        )
    )
    path = resolve_output_path(spark, target, "line_facts")
    return write_parquet(facts, path, partition_by=["partition_dt"])


def category_sales(
    spark: SparkSession, data_dir: str, *, snapshot_day: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report weekly sales and points by product category. Each line is counted exactly once."""
    warehouse = Warehouse(spark, data_dir)
    txn = warehouse.read("txn")
    headers = purchases(txn).select(
        "transaction_id", trunc_to_week("partition_dt").alias("week")
    )
    lines = join_lines_to_headers(
        parse_sales_lines(warehouse.read("txn_detail")), headers, txn
    )
    return (
        build_label_lookup(warehouse, snapshot_day)
        .attach(lines)
        .groupBy("week", "category", "sub_category")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("transaction_id").alias("baskets"),
            total("qty").alias("quantity"),
            total("amount").alias("amount"),
            total("points").alias("points"),
        )
    )


def top_products_per_outlet(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    top: int = 10
) -> DataFrame:
    """Return the top products at each outlet, ranked by basket count."""
    warehouse = Warehouse(spark, data_dir)
    txn = warehouse.read("txn")
    with_site = build_site_lookup(warehouse, snapshot_day).attach(
        purchases(txn), "inner"
    )
    lines = parse_sales_lines(warehouse.read("txn_detail"))
    sales = (
        join_lines_to_headers(
            lines, with_site.select("transaction_id", "outlet_id"), txn
        )
        .where(F.isnotnull("product_code"))
        .groupBy("outlet_id", "product_code")
        .agg(
            F.count_distinct("transaction_id").alias("baskets"),
            total("amount").alias("amount"),
        )
    )
    top_products = top_n_per_key(
        sales, ["outlet_id"], [F.desc("baskets"), "product_code"], top
    )
    return top_products.select(
        "outlet_id", "position", "product_code", "baskets", "amount"
    )


def derive_product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's most frequent group and median unit price from the basket lines."""
    amount, qty = F.col("amount"), F.col("qty")
    unit_price = F.when((amount > 0) & (qty > 0), amount / qty).alias("unit_price")
    # Both aggregations below use this histogram. Materialize it so the lines are parsed only once.
    histogram = materialize(
        parse_sales_lines(Warehouse(spark, data_dir).read("txn_detail"))
        .groupBy("product_code", "group_code", unit_price)
        .count()
    ).where(F.isnotnull("product_code"))
    count_with_group = F.when(F.isnotnull("group_code"), F.col("count"))
    frequency_sort_key = F.struct(-or_zero(count_with_group), "group_code")
    group_stats = (
        histogram.groupBy("product_code", "group_code")
        .agg(F.sum("count").alias("count"))
        .groupBy("product_code")
        .agg(
            F.min(frequency_sort_key)["group_code"].alias("group_code"),
            F.sum("count").alias("line_count"),
            (F.sum("count") - total(count_with_group)).alias("missing_lines"),
            (total(count_with_group) - or_zero(F.max(count_with_group))).alias(
                "conflicting_lines"
            ),
        )
    )
    median_prices = compute_medians(
        histogram, ["product_code"], "unit_price", copies="count"
    )
    return group_stats.join(median_prices, "product_code", "left")
