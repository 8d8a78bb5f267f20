r"""Expressions for the fields of backslash-escaped records and their embedded JSON.

In these records, each comma, backslash, CR and LF in a field is prefixed with a backslash. JSON
fields also have a backslash before each double quote, which is written to the file as `\\"`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stampbook.functions import ColumnOrName, as_column, built_once

_SPECIAL_CHARACTERS = "\\,\r\n"

# Matches one field, including its escape sequences.
FIELD_PATTERN = r"(?s:[^\\,]++|\\.)*+"

# Before Java 19, doubles in scientific notation could be printed with more digits than needed.
_LONG_DOUBLE_PATTERN = r"-?[0-9]\.[0-9]{15,}E-?[0-9]+"
_JSON_TOKEN_PATTERN = rf'(?s)"(?:[^"\\]++|\\.)*+"|{_LONG_DOUBLE_PATTERN}|.'


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving escape sequences."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),"), 1
    )


def unescape_field(field: Column) -> Column:
    """Unescape a field, returning null if it is empty."""
    value = field
    for char in reversed(_SPECIAL_CHARACTERS):
        value = F.replace(value, F.lit("\\" + char), F.lit(char))
    return F.when(field != "", value)


def to_compact_json(value: ColumnOrName) -> Column:
    """Serialize to compact JSON, preserving field order and null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


@built_once
def with_shortest_doubles(json: ColumnOrName, /) -> Column:
    """Rewrite JSON doubles in their shortest round-trip form: 2.0E23, not 1.9999999999999998E23."""

    def shorten_token(token: Column) -> Column:
        value = token.cast("double")
        candidates = [F.format_string(f"%.{digits}E", value) for digits in (14, 15, 16)]
        lossless = [
            F.when(candidate.cast("double") == value, candidate)
            for candidate in candidates
        ]
        trimmed = F.regexp_replace(
            F.coalesce(*lossless, token), r"(?<=[0-9])0*E\+?(-?)0*", "E$1"
        )
        return F.when(token.rlike(f"^{_LONG_DOUBLE_PATTERN}"), trimmed).otherwise(token)

    text = as_column(json)
    tokens = F.regexp_extract_all(json, F.lit(_JSON_TOKEN_PATTERN), 0)
    has_long_double = text.contains("E") & text.rlike(_LONG_DOUBLE_PATTERN)
    return F.when(
        has_long_double, F.array_join(F.transform(tokens, shorten_token), "")
    ).otherwise(text)


def escape_quotes(text: ColumnOrName) -> Column:
    return F.replace(text, F.lit('"'), F.lit('\\"'))


def unescape_quotes(text: ColumnOrName) -> Column:
    return F.replace(text, F.lit('\\"'), F.lit('"'))
