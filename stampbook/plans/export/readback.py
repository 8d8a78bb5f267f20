"""Read and parse a delivered export the way the downstream consumer does."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.functions.escaping import split_fields, unescape_quotes
from stampbook.plans.export.documents import EXPORT_SCHEMA, JSON_COLUMNS
from stampbook.sinks.rejects import RejectsWriter
from stampbook.sources.delimited import read_escaped_records, parse_escaped_fields
from stampbook.storage import materialize

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "junk",
}


def delivered_items(
    spark: SparkSession,
    delivery_dir: str,
    *,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read an export's line items using only the delivered files, as the consumer does.

    Malformed records are quarantined, or fail the job if `strict` is set.
    """
    return explode_line_items(
        read_export(spark, delivery_dir, RejectsWriter(spark, rejects_dir, strict))
    )


def read_export(spark: SparkSession, path: str, rejects: RejectsWriter) -> DataFrame:
    """Read delivered records, reversing both layers of escaping and parsing the JSON columns.

    Records must have all 14 fields and valid JSON. Invalid records are quarantined with the reason
    in `problem`.
    """
    has_invalid_json = reduce(operator.or_, map(F.isnull, JSON_COLUMNS))
    reject_reason = F.when(F.size("fields") != len(EXPORT_SCHEMA), "field_count").when(
        has_invalid_json, "json"
    )
    parsed = materialize(
        read_escaped_records(spark, path)
        .withColumn("fields", split_fields("record"))
        .select("*", *parse_escaped_fields("fields", EXPORT_SCHEMA))
        .transform(_with_parsed_json)
        .withColumn("problem", reject_reason)
        .withColumn("record", F.when(F.isnotnull("problem"), F.col("record")))
        .drop("fields")
    )
    malformed = parsed.where(F.isnotnull("problem")).select(
        "file_path", "problem", "record"
    )
    rejects.quarantine("unreadable_records", malformed)
    return parsed.where(F.isnull("problem")).select(*EXPORT_SCHEMA.names)


def _with_parsed_json(records: DataFrame) -> DataFrame:
    """Parse each JSON column, yielding null unless the entire value matches its schema.

    Spark's parser ignores trailing content after a complete value, so each value is wrapped in an
    object with a final sentinel field that confirms the whole input was consumed.
    """
    parsed_cols, value_cols = {}, {}
    for name, value_schema in JSON_COLUMNS.items():
        wrapped = F.concat(
            F.lit('{"value":'), unescape_quotes(name), F.lit(',"ended":true}')
        )
        wrapper_schema = f"value {value_schema}, ended boolean, junk string"
        parsed_cols[name] = F.from_json(wrapped, wrapper_schema, STRICT_JSON_OPTIONS)
        wrapper = F.col(name)
        value_cols[name] = F.when(
            wrapper["ended"] & F.isnull(wrapper["junk"]), wrapper["value"]
        )
    return records.withColumns(parsed_cols).withColumns(value_cols)


def explode_line_items(export: DataFrame) -> DataFrame:
    """Explode a parsed export into one row per line item of each record."""
    return export.select("*", F.posexplode("products").alias("index", "item")).select(
        F.col("gateway.transactionId").try_cast("bigint").alias("transaction_id"),
        (F.col("index") + 1).alias("item_no"),
        F.col("cardId").alias("card_id"),
        F.col("user.id").alias("user_id"),
        F.col("merchantReference").alias("merchant_reference"),
        "item.amount",
        F.col("item.categoryCode").alias("category_code"),
        F.col("item.productCode").alias("product_code"),
        "item.quantity",
    )
