"""Match reversals to their original purchases and audit them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.defaults import REVERSAL_CODE
from stampbook.functions.numbers import card_number, to_exact_decimal, or_zero
from stampbook.functions.text import is_one_of
from stampbook.operators.joins import Lookup, salted_join
from stampbook.operators.ranking import first_per_key
from stampbook.operators.windows import get_hot_key_slices, with_running_totals
from stampbook.plans.transactions import (
    is_purchase,
    build_load_order_slices,
    deduplicate_transactions,
)
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize, materialize_with_count


def get_linked_reversals(txn: DataFrame, links: DataFrame) -> DataFrame:
    """Return deduplicated reversals with their card, absolute `amount` and `purchase_id`, if any.

    If a reversal has several links, the latest one with a non-null `purchase_id` is used.
    """
    valid_links = links.where(F.isnotnull("purchase_id"))
    latest_links = first_per_key(
        valid_links, ["reversal_id"], [F.desc("recorded_at"), F.desc("purchase_id")]
    )
    reversals = deduplicate_transactions(
        txn.where(is_one_of("tx_type_code", [REVERSAL_CODE])),
        "partition_dt",
        card_number().alias("card_no"),
        F.abs(or_zero("total_txn_value")).alias("amount"),
    ).withColumnRenamed("transaction_id", "reversal_id")
    return reversals.join(latest_links.drop("recorded_at"), "reversal_id", "left")


def reversal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reversal against its original purchase to detect improper refunds.

    `status` is the first match among `unlinked`, `unknown`, `not_purchase`, `other_card` and
    `excess`, otherwise `ok`. `reversed_so_far` is the running total of the purchase's reversals
    in load order.
    """
    warehouse = Warehouse(spark, data_dir)
    txn = warehouse.read("txn")
    join_keys = ["purchase_id"]
    reversals, reversal_count = materialize_with_count(
        get_linked_reversals(txn, warehouse.read("reversal_links"))
    )
    headers = txn.select(
        F.col("transaction_id").alias("purchase_id"),
        is_purchase().eqNullSafe(True).alias("is_purchase"),
        card_number().alias("buyer"),
        F.col("total_txn_value").alias("paid"),
    )
    purchase_id_lookup = Lookup.of_rows(
        reversals.select(join_keys).distinct(), join_keys, reversal_count
    )
    linked_headers = purchase_id_lookup.attach(headers, "left_semi")
    joined = materialize(
        salted_join(reversals, linked_headers.distinct(), join_keys, "left")
    )

    # Tills enter the same placeholder ID whenever there is no receipt. Those rows skip the window.
    has_purchase = F.col("is_purchase").eqNullSafe(True)
    matched = joined.where(has_purchase)
    with_totals = with_running_totals(
        matched,
        keys=join_keys,
        order=["partition_dt", "reversal_id"],
        slices=get_hot_key_slices(
            matched, join_keys, build_load_order_slices("reversal_id")
        ),
        totals={"so_far": to_exact_decimal("amount")},
    )
    running_total = F.round("so_far", 2).cast("double")
    status = (
        F.when(F.isnull("purchase_id"), "unlinked")
        .when(F.isnull("is_purchase"), "unknown")
        .when(~has_purchase, "not_purchase")
        .when(F.col("card_no") != F.col("buyer"), "other_card")
        .when(running_total > F.col("paid"), "excess")
        .otherwise("ok")
    )
    return with_totals.unionByName(
        joined.where(~has_purchase), allowMissingColumns=True
    ).select(
        "reversal_id",
        "partition_dt",
        "amount",
        "purchase_id",
        running_total.alias("reversed_so_far"),
        status.alias("status"),
    )
