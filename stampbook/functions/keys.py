"""Taking object keys such as `txn/type=issue/year=2024/month=10/day=5/0.csv` apart."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stampbook.functions import ColumnOrName
from stampbook.functions.text import null_if_empty

# Matches a key directly under a date partition. Capture groups: prefix, year, month and day.
_PARTITIONED_KEY_PATTERN = (
    r"(?s)\A(.*/|)year=(?!0000)([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/[^/]*\z"
)


def extract_folder(key: ColumnOrName) -> Column:
    """Return the key up to and including its last slash, or an empty string if it has none."""
    return F.regexp_extract(key, r"(?s)\A.*/", 0)


def extract_file_name(key: ColumnOrName) -> Column:
    return F.substring_index(key, "/", -1)


def extract_partition_root(key: ColumnOrName) -> Column:
    """Return the prefix before the `year=/month=/day=` partition directories."""
    return F.regexp_extract(key, _PARTITIONED_KEY_PATTERN, 1)


def partition_date(key: ColumnOrName) -> Column:
    """Parse the date from the key's last three directories, or return null if it is invalid."""
    date_string = F.regexp_replace(key, _PARTITIONED_KEY_PATTERN, "$2-$3-$4")
    return F.when(
        F.rlike(key, F.lit(_PARTITIONED_KEY_PATTERN)), date_string.try_cast("date")
    )


def batch_number(key: ColumnOrName) -> Column:
    """Return N if the file is named `N.csv`, otherwise null."""
    digits = F.regexp_extract(extract_file_name(key), r"\A([0-9]{1,18})\.csv\z", 1)
    return null_if_empty(digits).cast("bigint")
