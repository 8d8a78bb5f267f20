"""Operations on all string columns of a DataFrame."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stampbook.functions import column_named


def get_text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def map_text_columns(df: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    """Apply `func` to every string column, leaving other columns unchanged."""
    return df.withColumns(
        {name: func(column_named(name)) for name in get_text_columns(df)}
    )


def find_cells_with_commas(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Return `id_cols`, `column_name` and `cell_value` for each string cell containing a comma."""
    value_cols = [
        column_named(name) for name in get_text_columns(df) if name not in id_cols
    ]
    return df.unpivot(list(id_cols), value_cols, "column_name", "cell_value").where(
        F.contains("cell_value", F.lit(","))
    )
