"""CSV dialects of downstream consumers, with expressions to serialize and split records.

Spark's CSV source can't read or write escapes outside quotes, so records are handled as plain text.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from stampbook.functions import ColumnOrName, column_named
from stampbook.functions.dates import timestamp_text

QUOTING_MODES = ("none", "minimal", "nonnumeric", "all")
_DELIMITERS = ",\r\n"
_UNESCAPED_TYPES = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class CsvDialect:
    """A comma-delimited, LF-terminated CSV format that writes nulls as empty strings.

    When `quoting` is `none`, each comma, CR, LF and escape character is prefixed with `escape`.
    The other modes double `quote` and `escape` (if set), and quote fields that contain a quote or
    a delimiter (`minimal`), non-numeric fields (`nonnumeric`), or every field (`all`).
    """

    quoting: str = "none"
    quote: str = "'"
    escape: str | None = "\\"

    def __post_init__(self) -> None:
        special_chars = (
            [self.quote] if self.escape is None else [self.quote, self.escape]
        )
        if self.quoting not in QUOTING_MODES:
            raise ValueError(
                f"quoting must be one of {QUOTING_MODES}, not {self.quoting!r}"
            )
        has_invalid_char = any(
            len(char) != 1 or char in _DELIMITERS for char in special_chars
        )
        if has_invalid_char or self.quote == self.escape:
            raise ValueError(
                "quote and escape must be two different characters, and no delimiters"
            )
        if self.quoting == "none" and self.escape is None:
            raise ValueError("Without quoting, an escape character is needed")

    def header(self, schema: StructType) -> Column:
        names = F.transform(F.lit(schema.names), lambda name: self._protected(name))
        return F.array_join(names, ",")

    def record(self, schema: StructType) -> Column:
        """Serialize the columns of `schema` as one record, without the trailing LF."""
        return F.concat_ws(",", *map(self._field, schema))

    def split_records(self, text: ColumnOrName) -> Column:
        """Split a file's contents into raw records, preserving quotes and escapes."""
        char = re.escape(self.escape if self.quoting == "none" else self.quote)
        escaped_or_quoted = (
            f"{char}.?" if self.quoting == "none" else f"{char}[^{char}]*+{char}?"
        )
        record_pattern = rf"(?s)\G(?!\z)((?:[^{char}\n]++|{escaped_or_quoted})*+)\n?"
        return F.regexp_extract_all(text, F.lit(record_pattern), 1)

    def _field(self, field: StructField) -> Column:
        value = column_named(field.name)
        data_type = field.dataType
        if isinstance(data_type, (TimestampType, TimestampNTZType)):
            value = timestamp_text(value)
        elif isinstance(data_type, (StructType, ArrayType, MapType)):
            value = F.to_json(value)
        text = F.coalesce(value.cast("string"), F.lit(""))
        if self == ESCAPED_DIALECT and isinstance(data_type, _UNESCAPED_TYPES):
            return text
        return self._protected(text, isinstance(data_type, NumericType))

    def _protected(self, text: Column, is_numeric: bool = False) -> Column:
        if self.quoting == "none":
            # Replace the escape character first to avoid double-escaping the delimiters.
            for char in self.escape + _DELIMITERS:
                text = F.replace(text, F.lit(char), F.lit(self.escape + char))
            return text
        needs_quotes = text.rlike(f"[{re.escape(self.quote)}{_DELIMITERS}]")
        for char in filter(None, (self.escape, self.quote)):
            text = F.replace(text, F.lit(char), F.lit(2 * char))
        quoted = F.concat(F.lit(self.quote), text, F.lit(self.quote))
        if self.quoting == "all" or (self.quoting == "nonnumeric" and not is_numeric):
            return quoted
        return F.when(needs_quotes, quoted).otherwise(text)


# The dialect expected by consumers of the export and campaign files.
ESCAPED_DIALECT = CsvDialect()
