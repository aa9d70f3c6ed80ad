"""Helpers for referencing columns by object or name, and for binding expressions to variables."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a `Column`, passing an existing `Column` through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, as Spark re-evaluates each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
