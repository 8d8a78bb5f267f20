"""Column expressions. All use Spark's built-in functions and run in the JVM."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def column_named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per SparkContext when all its arguments are column names.

    Large expressions take hundreds of JVM calls to build.
    """

    @lru_cache(maxsize=64)
    def cached_build(_spark_context: SparkContext, *names: str) -> Column:
        return build(*names)

    @wraps(build)
    def wrapper(*columns: ColumnOrName) -> Column:
        if all(isinstance(column, str) for column in columns):
            return cached_build(SparkContext.getOrCreate(), *columns)
        return build(*columns)

    return wrapper
