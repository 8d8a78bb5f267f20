"""Broadcast and salted joins of large, possibly skewed fact tables to lookup tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from stampbook.functions import column_named
from stampbook.functions.numbers import or_zero, total
from stampbook.operators.skew import build_hot_key_condition, get_shuffle_partitions
from stampbook.storage import materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.stampbook.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Per-row and per-field size in a broadcast table, excluding variable-length data.
ROW_BYTES = 24
FIELD_BYTES = 8

# Replicating right-side rows is safe only for join types that never return them unmatched.
LEFT_DRIVEN_JOINS = ("inner", "left", "left_semi", "left_anti")

_SALT = "_salt"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Sort-merge join two tables, salting the hot keys of `facts` to spread them across tasks.

    Only the rows of `other` with a hot key are replicated. Without hot keys this is a plain
    join. The salt comes from the input partition id, so it is stable across task retries. Spark
    chooses the number of join partitions unless `tasks` is set.
    """
    if how not in LEFT_DRIVEN_JOINS:
        raise ValueError(f"Join type must be one of {LEFT_DRIVEN_JOINS}, not {how!r}")
    # Compare type names, because materializing a nested key makes all its fields nullable.
    if any(dict(facts.dtypes)[key] != dict(other.dtypes)[key] for key in keys):
        raise ValueError(f"Both sides must have the same types for {list(keys)}")

    def sort_merge_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks is not None:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        # Both sides grow with the data. Stop Spark broadcasting one just because it compresses well.
        return left.join(right.hint("merge"), on, how)

    is_hot = build_hot_key_condition(facts, keys)
    if is_hot is None:
        return sort_merge_join(facts, other, list(keys))
    num_salts = max(get_shuffle_partitions(facts), tasks or 0)
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    exploded_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_dfs = facts.withColumn(_SALT, salt), other.withColumn(_SALT, exploded_salt)
    return sort_merge_join(*salted_dfs, [*keys, _SALT]).drop(_SALT)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key and an upper bound on its size.

    Uses a broadcast join if the size is within the broadcast limit, and a salted join otherwise.
    """

    rows: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], bound: DataFrame | None = None
    ) -> "Lookup":
        """Estimate the size from `rows`, or from `bound`, a cheaper table that is at least as large."""
        sizing_df = rows if bound is None else bound
        return cls(
            rows,
            keys,
            sizing_df.agg(
                _estimate_total_bytes(sizing_df, _estimate_fixed_bytes(rows))
            ).first()[0],
        )

    @classmethod
    def store(cls, rows: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize `rows` and estimate their size during the write."""
        materialized_df, metrics = materialize_with_metrics(
            rows, size=_estimate_total_bytes(rows, _estimate_fixed_bytes(rows))
        )
        return cls(materialized_df, keys, metrics["size"])

    @classmethod
    def of_rows(
        cls, rows: DataFrame, keys: Sequence[str], row_count: int, nested_bytes: int = 0
    ) -> "Lookup":
        """Create a lookup with at most `row_count` rows and `nested_bytes` of total array data."""
        return cls(rows, keys, row_count * _estimate_fixed_bytes(rows) + nested_bytes)

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= get_broadcast_limit(self.rows.sparkSession)

    def where(self, condition: Column) -> "Lookup":
        return replace(self, rows=self.rows.where(condition))

    def attach(
        self, facts: DataFrame, how: str = "left", tasks: int | None = None
    ) -> DataFrame:
        """Join `facts`, as the left side, to the lookup. Null keys never match."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), list(self.keys), how)
        return salted_join(facts, self.rows, self.keys, how, tasks)


def _estimate_fixed_bytes(rows: DataFrame) -> int:
    return ROW_BYTES + FIELD_BYTES * len(rows.columns)


def _estimate_total_bytes(rows: DataFrame, fixed_bytes: int) -> Column:
    """Build an aggregate that sums `fixed_bytes` plus the variable-length data of each row."""
    row_bytes = F.lit(fixed_bytes).cast("bigint")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += or_zero(F.octet_length(column_named(field.name)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += or_zero(F.octet_length(F.to_json(column_named(field.name))))
    return total(row_bytes)
