"""Unions of tables with different schemas."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NullType

from stampbook.functions import column_named


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null.

    Integers of different widths are widened. Any other type conflict is cast to string, because
    a common numeric type would lose the last digits of a card number or fail on malformed values.
    """
    tables = list(tables)
    column_types = defaultdict(set)
    for df in tables:
        for field in df.schema:
            if not isinstance(field.dataType, NullType):
                is_integer = isinstance(field.dataType, IntegralType)
                column_types[field.name].add(
                    "integer" if is_integer else field.dataType.simpleString()
                )

    def cast_conflicting_columns(df: DataFrame) -> DataFrame:
        conflicts = [name for name in df.columns if len(column_types[name]) > 1]
        return df.withColumns(
            {name: column_named(name).cast("string") for name in conflicts}
        )

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(cast_conflicting_columns, tables),
    )


def union_tables_with_source(
    tables: Mapping[str | int, DataFrame], source_col: str = "source_table"
) -> DataFrame:
    """Like `union_tables`, with a leading column that identifies each row's source table."""
    return union_tables(
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )
