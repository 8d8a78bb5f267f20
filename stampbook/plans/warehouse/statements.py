"""Jobs that run user-supplied SQL against the warehouse."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.defaults import DEFAULT_RUN_DATE
from stampbook.functions.text import STRIP_PATTERN
from stampbook.operators.numbering import with_row_number
from stampbook.sources.warehouse import Warehouse

PREVIEW_ROWS = 1_000

# Daily revenue by payment method.
PAYMENT_MIX_SQL = """
    WITH purchases AS (
        SELECT DISTINCT
            transaction_id,
            partition_dt,
            regexp_extract(form_of_pmt, :stripped) AS payment_mode,
            total_txn_value
        FROM txn
        WHERE partition_dt BETWEEN :from_day AND :to_day
          AND total_txn_value >= :min_amount
          AND regexp_extract(tx_type_code, :stripped) IN ('0', '4')
    )
    SELECT
        partition_dt,
        payment_mode,
        count(*) AS purchases,
        sum(total_txn_value) AS amount,
        try_divide(
            sum(total_txn_value), sum(sum(total_txn_value)) OVER (PARTITION BY partition_dt)
        ) AS day_share
    FROM purchases
    GROUP BY partition_dt, payment_mode
"""
PAYMENT_MIX_PARAMETERS = {
    "from_day": date(2024, 7, 15),
    "to_day": DEFAULT_RUN_DATE,
    "min_amount": 30,
}

# All transactions, sorted by value in descending order.
LARGEST_TRANSACTIONS_SQL = """
    SELECT DISTINCT transaction_id, partition_dt, card_no, terminal_id, total_txn_value
    FROM txn
    ORDER BY total_txn_value DESC NULLS LAST, transaction_id
"""


def sql_source(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = PAYMENT_MIX_SQL,
    parameters: Mapping[str, Any] | None = PAYMENT_MIX_PARAMETERS,
) -> DataFrame:
    """Run parameterized SQL against the warehouse tables. Defaults to the payment-mix report.

    Any statement can use `regexp_extract(text, :stripped)` to trim strings as the other jobs do.
    """
    return Warehouse(spark, data_dir).sql(
        statement, {"stripped": STRIP_PATTERN, **(parameters or {})}
    )


def sql_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = LARGEST_TRANSACTIONS_SQL,
    parameters: Mapping[str, Any] | None = None,
    cap: int | None = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first `cap` rows of a query, with a `position` row number in query order.

    The cap is applied to the result, so the statement may have its own LIMIT. If `cap` is None,
    the full result is numbered in parallel, and `position` is a bigint for 2^31 rows or more.
    """
    result_df = sql_source(spark, data_dir, statement=statement, parameters=parameters)
    if cap is None:
        numbered_df = with_row_number(
            result_df.select(F.struct("*").alias("row")), "position"
        )
        position_type = "int" if numbered_df.count() < 2**31 else "bigint"
        return numbered_df.select(F.col("position").cast(position_type), "row.*")
    position = F.row_number().over(Window.orderBy(F.monotonically_increasing_id()))
    return result_df.limit(cap).select(position.alias("position"), "*")
