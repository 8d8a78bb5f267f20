"""Parse numbers from strings.

Spark's casts are too permissive (`12d`, `nan`, hexadecimal) and slow on invalid input, so each
cast is guarded by a regex. Results are the same with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stampbook.functions import ColumnOrName, as_column, built_once
from stampbook.functions.text import padded, strip

CARD_PATTERN = "[0-9]{1,18}"
INTEGER_PATTERN = "[+-]?[0-9]{1,18}"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Fast path: nearly all values match one of these patterns and can be cast without further checks.
_PLAIN_INTEGER_PATTERN = r"\A[0-9]{1,18} *\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]{1,18}(?:\.[0-9]+)? *\z"


def _matches(text: ColumnOrName, pattern: str) -> Column:
    return F.rlike(text, F.lit(pattern))


@built_once
def card_number(text: ColumnOrName = "card_no", /) -> Column:
    """Parse a card number as a bigint, ignoring padding and leading zeros; null if malformed."""
    return F.when(
        _matches(text, _PLAIN_INTEGER_PATTERN), as_column(text).cast("bigint")
    ).when(_matches(text, padded(CARD_PATTERN)), strip(text).cast("bigint"))


def is_malformed_card(text: ColumnOrName = "card_no") -> Column:
    """Return true if the text is not a valid card number, or null for null input."""
    return ~_matches(text, padded(CARD_PATTERN))


def strict_card_number(text: ColumnOrName = "card_no") -> Column:
    """Like `card_number`, but fail the query on a malformed value. Nulls pass through."""
    error = F.raise_error(F.concat(F.lit("Malformed card number: "), text))
    return F.when(is_malformed_card(text), error).otherwise(card_number(text))


def is_integer(text: ColumnOrName) -> Column:
    return _matches(text, padded(INTEGER_PATTERN))


@built_once
def number(text: ColumnOrName, /) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null."""
    value = strip(text).cast("double")
    return F.when(
        _matches(text, _PLAIN_DECIMAL_PATTERN), as_column(text).cast("double")
    ).when(
        _matches(text, padded(NUMBER_PATTERN)),
        F.when(F.abs(value) < float("inf"), value),
    )


@built_once
def whole_number(text: ColumnOrName, /) -> Column:
    """Parse an integer that fits in a bigint, or return null. `012` and `12.0` both give 12."""
    return _as_bigint(text, truncate=False)


@built_once
def truncated_number(text: ColumnOrName, /) -> Column:
    """Parse a number and truncate it to a bigint. Return null if it is invalid or overflows."""
    return _as_bigint(text, truncate=True)


def _as_bigint(text: ColumnOrName, *, truncate: bool) -> Column:
    # Casting via decimal preserves precision above 2^53. Check the magnitude as a double first,
    # because extreme exponents are very expensive to parse as decimals.
    stripped = strip(text)
    magnitude = F.abs(stripped.cast("double"))
    decimal = stripped.try_cast("decimal(38,19)")
    integer = decimal.try_cast("bigint")
    parsed = F.when(magnitude < 1 if truncate else magnitude == 0, 0).when(
        magnitude.between(1, 1e19),
        integer if truncate else F.when(decimal == integer, integer),
    )
    return F.when(
        _matches(text, _PLAIN_INTEGER_PATTERN), as_column(text).cast("bigint")
    ).when(_matches(text, padded(NUMBER_PATTERN)), parsed)


def format_code(code: ColumnOrName) -> Column:
    """Format an integer code as a string, using an empty string for null."""
    return F.coalesce(as_column(code).cast("string"), F.lit(""))


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def to_exact_decimal(value: ColumnOrName) -> Column:
    """Cast an amount or points value to decimal, so that sums don't depend on row order."""
    return as_column(value).cast("decimal(38,6)")


def total(value: ColumnOrName) -> Column:
    """Sum the values, treating nulls as 0."""
    return or_zero(F.sum(value))


def floor_divide(value: ColumnOrName, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the full 64-bit range."""
    quotient = F.call_function("div", as_column(value), F.lit(divisor))
    return F.when(as_column(value) % divisor < 0, quotient - 1).otherwise(quotient)
