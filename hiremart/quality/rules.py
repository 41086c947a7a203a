"""Row-level validation rules.

A rule is a boolean column that, like a SQL CHECK constraint, is violated only when it is false: null passes.
Because rules are plain column expressions, any number of them can be evaluated in one scan.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    when,
)

from hiremart.functions.columns import ColumnOrName, as_column
from hiremart.functions.text import has_text


def not_null(column: ColumnOrName) -> Column:
    """Require a non-null value."""
    return as_column(column).isNotNull()


def not_empty_string(column: ColumnOrName, trim_whitespace: bool = True) -> Column:
    """Require a non-empty string. By default, a string of only spaces counts as empty."""
    return has_text(column) if trim_whitespace else as_column(column) != ""


def accepted_values(column: ColumnOrName, values: Sequence) -> Column:
    """Require non-null values to be in `values`."""
    return as_column(column).isNull() | as_column(column).isin(list(values))


def not_accepted_values(column: ColumnOrName, values: Sequence) -> Column:
    """Reject any value in `values`."""
    return ~as_column(column).isin(list(values))


def accepted_range(
    column: ColumnOrName,
    min_value: Any = None,
    max_value: Any = None,
    inclusive: bool = True,
) -> Column:
    """Require the value to be within the bounds. Each bound is optional and may be a literal or a column."""
    compare = operator.le if inclusive else operator.lt
    return compare(lit(min_value), as_column(column)) & compare(
        as_column(column), lit(max_value)
    )


def expression_is_true(expression: str, column: str | None = None) -> Column:
    """Require a SQL predicate to hold. If `column` is given, `expression` (e.g. '>= 0') is appended to its name."""
    return expr(expression if column is None else f"{column} {expression}")


def violations(df: DataFrame, *rules: Column) -> DataFrame:
    """Return the rows that violate any rule. Simple rules benefit from predicate pushdown."""
    return df.filter(reduce(operator.or_, (~rule for rule in rules)))


def with_violated_rules(
    df: DataFrame, rules: Mapping[str, Column], output_column: str
) -> DataFrame:
    """Return the rows that violate any rule, with an array of the violated rule names in `output_column`."""
    violated_rules = array_compact(
        array(*(when(~rule, rule_name) for rule_name, rule in rules.items()))
    )
    return violations(df, *rules.values()).withColumn(output_column, violated_rules)


def explode_violations(
    df: DataFrame, rules: Mapping[str, Column], output_column: str
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in `output_column`."""
    return with_violated_rules(df, rules, output_column).withColumn(
        output_column, explode_outer(output_column)
    )


def failing_values(df: DataFrame, rules: Mapping[tuple[str, str], Column]) -> DataFrame:
    """Return the distinct failing values as strings, with row counts. `rules` is keyed by (column, rule name)."""
    violation_exprs = [
        when(~rule, array(lit(column), col(column).cast("string"), lit(rule_name)))
        for (column, rule_name), rule in rules.items()
    ]
    violations_df = violations(df, *rules.values()).select(
        explode(array_compact(array(*violation_exprs))).alias("found")
    )
    group_columns = [
        col("found")[i].alias(name)
        for i, name in enumerate(("column_name", "value", "rule"))
    ]
    return violations_df.groupBy(*group_columns).agg(count("*").alias("n_records"))
