"""Member identifiers sent to consumers of the export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stampbook.functions import ColumnOrName
from stampbook.functions.text import strip


def identity_type(
    email: ColumnOrName = "email", mobile: ColumnOrName = "mobile"
) -> Column:
    """Return `email` or `mobile`, whichever is the first non-null, or else an empty string.

    Empty values count as present.
    """
    return (
        F.when(F.isnotnull(email), "email")
        .when(F.isnotnull(mobile), "mobile")
        .otherwise("")
    )


def user_identity(
    email: ColumnOrName = "email", mobile: ColumnOrName = "mobile"
) -> Column:
    """Build an `{id, type}` struct, so that comparisons keep each id paired with its type."""
    user_id = strip(F.coalesce(email, mobile, F.lit("")))
    return F.struct(user_id.alias("id"), identity_type(email, mobile).alias("type"))
