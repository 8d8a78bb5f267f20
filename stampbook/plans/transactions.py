"""Shared transformations for transaction headers and line items."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.defaults import ONLINE_PURCHASE_CODE, PURCHASE_CODES
from stampbook.functions import ColumnOrName
from stampbook.functions.numbers import (
    card_number,
    is_malformed_card,
    number,
    or_zero,
    total,
    whole_number,
)
from stampbook.functions.text import is_one_of, strip
from stampbook.operators.joins import salted_join
from stampbook.operators.skew import deduplicate_by_key, estimate_num_partitions
from stampbook.operators.windows import get_hot_key_slices


def is_purchase(type_codes: Iterable[str] = PURCHASE_CODES) -> Column:
    return is_one_of("tx_type_code", type_codes)


def with_clean_keys(txn: DataFrame) -> DataFrame:
    """Cast `card_no` to bigint (null if malformed) and trim `terminal_id`."""
    return txn.withColumns(
        {"card_no": card_number(), "terminal_id": strip("terminal_id")}
    )


def filter_valid_cards(df: DataFrame) -> DataFrame:
    """Keep rows with a valid card number and cast `card_no` to bigint."""
    return df.where(~is_malformed_card()).withColumn("card_no", card_number())


def purchases(txn: DataFrame, type_codes: Iterable[str] = PURCHASE_CODES) -> DataFrame:
    """Return point-issuing transactions with normalized keys. Duplicates are not removed."""
    return with_clean_keys(txn.where(is_purchase(type_codes)))


def filter_card_purchases(
    txn: DataFrame, type_codes: Iterable[str] = PURCHASE_CODES
) -> DataFrame:
    """Return the `purchases` made with a valid card."""
    return purchases(txn.where(~is_malformed_card()), type_codes)


def deduplicate_transactions(
    transactions: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Select `transaction_id` and `columns`, dropping duplicate rows.

    Only these columns are shuffled, so callers should pass just the ones they need.
    """
    return transactions.select("transaction_id", *columns).distinct()


def build_load_order_slices(id_col: str = "transaction_id") -> Column:
    """Build a slice key ordered by load date and ID, with at most 2^20 IDs per slice."""
    return F.struct("partition_dt", F.shiftright(id_col, 20))


def get_hot_card_slices(txn: DataFrame, slice_key: Column) -> Column | None:
    """Return `slice_key` for the hot (skewed) cards in `txn`, for use with sliced windows."""
    return get_hot_key_slices(
        txn.withColumn("card_no", card_number()), ["card_no"], slice_key
    )


def get_card_spending(
    txn: DataFrame, type_codes: Iterable[str] = PURCHASE_CODES
) -> DataFrame:
    """Return deduplicated card purchases with a non-negative `spend` and a 0/1 `online` flag."""
    return deduplicate_transactions(
        filter_card_purchases(txn, type_codes),
        "card_no",
        "partition_dt",
        F.greatest("total_txn_value", F.lit(0.0)).alias("spend"),
        is_purchase([ONLINE_PURCHASE_CODE]).cast("int").alias("online"),
    )


def terminal_totals(txn: DataFrame) -> DataFrame:
    """Aggregate `purchases`, `amount` and `last_day` per trimmed terminal ID, including null."""
    return (
        deduplicate_transactions(
            purchases(txn), "terminal_id", "total_txn_value", "partition_dt"
        )
        .groupBy("terminal_id")
        .agg(
            F.count("*").alias("purchases"),
            total("total_txn_value").alias("amount"),
            F.max("partition_dt").alias("last_day"),
        )
    )


def header_points() -> Column:
    return or_zero("std_points_value") + or_zero("bonus_points_value")


def parse_line_columns() -> dict[str, Column]:
    """Parse a line item's string columns as numbers. Invalid values become null."""
    return {
        "product_code": whole_number("product_code"),
        "group_code": whole_number("group_code"),
        "value": number("value"),
        "std_pts": number("std_pts"),
        "bonus_pts": number("bonus_pts"),
    }


def line_points() -> Column:
    return or_zero(number("std_pts")) + or_zero(number("bonus_pts"))


def join_lines_to_headers(
    lines: DataFrame, headers: DataFrame, txn: DataFrame | None = None
) -> DataFrame:
    """Inner join line items to deduplicated `headers` on `transaction_id`.

    The partition count scales with the input to keep task size bounded. If `txn`, the source table
    of the headers, is given, it is used for size estimation instead of `headers`.
    """
    txn = headers if txn is None else txn
    num_partitions = estimate_num_partitions(lines, txn)
    return salted_join(
        lines.where(F.isnotnull("transaction_id")),
        deduplicate_by_key(headers, ["transaction_id"], num_partitions, bound=txn),
        ["transaction_id"],
        tasks=num_partitions,
    )


def find_headers_without_lines(
    lines: DataFrame, headers: DataFrame, txn: DataFrame
) -> DataFrame:
    """Return deduplicated headers with no line items, with tasks sized as in `join_lines_to_headers`."""
    join_keys = ["transaction_id"]
    num_partitions = estimate_num_partitions(lines, txn)
    line_keys_df = deduplicate_by_key(
        lines.select(join_keys).dropna(), join_keys, num_partitions
    ).withColumn("_sold", F.lit(True))
    # Use a left join and filter: Spark may push an anti join below the shuffle that sizes the tasks.
    joined_df = deduplicate_by_key(headers, join_keys, num_partitions, bound=txn).join(
        line_keys_df.hint("merge"), join_keys, "left"
    )
    return joined_df.where(F.isnull("_sold")).drop("_sold")
