"""Market basket analysis: association rules and frequent itemsets."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.numbers import whole_number
from stampbook.operators.cooccurrence import count_cooccurrences
from stampbook.plans.transactions import deduplicate_transactions, purchases
from stampbook.sources.warehouse import Warehouse
from stampbook.storage import materialize_with_count


def build_basket_item_sets(
    txn: DataFrame, txn_detail: DataFrame, code_column: str
) -> DataFrame:
    """Collect each purchase's distinct codes into `items`, dropping purchases that have none.

    The size of each set is bounded by the size of the product catalogue.
    """
    return (
        txn_detail.select("transaction_id", whole_number(code_column).alias("item"))
        .groupBy("transaction_id")
        .agg(F.collect_set("item").alias("items"))
        .join(deduplicate_transactions(purchases(txn)), "transaction_id")
        .where(F.size("items") > 0)
        .select("items")
    )


def basket_rules(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 5
) -> DataFrame:
    """Compute association rules for product pairs, with confidence and lift in both directions."""
    warehouse = Warehouse(spark, data_dir)
    baskets = build_basket_item_sets(
        warehouse.read("txn"), warehouse.read("txn_detail"), "product_code"
    )
    rule_structs = []
    for antecedent, consequent in ("ab", "ba"):
        confidence = F.col("together") / F.col(f"sets_{antecedent}")
        rule_structs.append(
            F.struct(
                F.col(f"item_{antecedent}").alias("product_a"),
                F.col(f"item_{consequent}").alias("product_b"),
                "together",
                confidence.alias("confidence"),
                (confidence / (F.col(f"sets_{consequent}") / F.col("all_sets"))).alias(
                    "lift"
                ),
            )
        )
    return count_cooccurrences(baskets, min_baskets).select(
        F.inline(F.array(*rule_structs))
    )


def frequent_group_sets(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 5, min_one_in: int = 1000
) -> DataFrame:
    """Mine frequent itemsets of product groups, of any size, with FP-growth.

    An itemset must appear in at least `min_baskets` baskets and have a support of at least
    1 / `min_one_in`.
    """
    warehouse = Warehouse(spark, data_dir)
    baskets, basket_count = materialize_with_count(
        build_basket_item_sets(
            warehouse.read("txn"), warehouse.read("txn_detail"), "group_code"
        )
    )
    min_count = max(min_baskets, math.ceil(basket_count / min_one_in))
    # FP-growth rounds fractional support up to a count. Subtract 0.5 to allow for float error.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, min_count))
    return (
        fp_growth.fit(baskets)
        .freqItemsets.where(F.col("freq") >= min_count)
        .select(
            F.sort_array("items").alias("group_codes"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("baskets"),
            (F.col("freq") / basket_count).alias("support"),
        )
    )
