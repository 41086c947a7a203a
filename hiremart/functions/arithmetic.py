"""Arithmetic expressions that handle nulls and division by zero."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from hiremart.functions.columns import ColumnOrName, as_column


def or_zero(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def safe_add(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Add the columns, treating null as 0."""
    return reduce(operator.add, map(or_zero, (first, *others)))


def safe_subtract(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Subtract the other columns from the first, treating null as 0."""
    return reduce(operator.sub, map(or_zero, (first, *others)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if either operand is null or the denominator is 0.

    Operands are cast to double because Spark would round the quotient of high-precision decimals to six places.
    """
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percentage(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return 100 * count / total for two counts, rounded half up to two decimal places.

    The result is a decimal because floating-point error would round a tie such as 1.005 incorrectly.
    """
    return F.round(
        try_divide(as_column(count).cast("decimal(19,0)") * 100, as_column(total)), 2
    )


def width_bucket(
    column: ColumnOrName,
    low: float | Column,
    high: float | Column,
    num_buckets: int | Column,
) -> Column:
    """Return the 1-based equal-width bucket number; 0 below `low` and `num_buckets + 1` at or above `high`."""
    return F.width_bucket(column, lit(low), lit(high), lit(num_buckets)).cast("int")
