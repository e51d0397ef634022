"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas, so it would otherwise recompute
    the value for every array element that references it.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to a string that Python can decode, replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))
