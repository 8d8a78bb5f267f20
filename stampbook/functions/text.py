"""Clean padded, free-form text from point-of-sale terminals and sign-up forms."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stampbook.functions import ColumnOrName, as_column

# Unicode whitespace plus the four separator control characters U+001C to U+001F.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"

# Captures the text without leading or trailing whitespace.
STRIP_PATTERN = rf"(?s)\A[{_WHITESPACE_CHARS}]*+(.*[^{_WHITESPACE_CHARS}])?"


def strip(text: ColumnOrName) -> Column:
    """Strip whitespace from both ends. Spark's `trim` would leave tabs and non-breaking spaces."""
    return F.regexp_extract(text, STRIP_PATTERN, 1)


def padded(pattern: str) -> str:
    """Anchor `pattern` to match the whole string, allowing leading and trailing whitespace."""
    return rf"\A[{_WHITESPACE_CHARS}]*+(?:{pattern})[{_WHITESPACE_CHARS}]*+\z"


def is_one_of(text: ColumnOrName, codes: Iterable[str]) -> Column:
    """Check whether the stripped text equals one of `codes`."""
    codes = list(codes)
    exact_match = as_column(text).isin(codes)
    pattern = padded("|".join(map(re.escape, codes)))
    return exact_match | F.rlike(text, F.lit(pattern)) if codes else exact_match


def remove_commas(text: ColumnOrName) -> Column:
    return F.replace(text, F.lit(","))


def delivery_text(text: ColumnOrName) -> Column:
    """Sanitize text for delivery to partners: remove commas, then strip whitespace."""
    return strip(remove_commas(text))


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so that distinct non-ASCII letters never collide."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digits_only(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")
