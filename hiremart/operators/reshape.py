"""Pivot and unpivot transformations."""

import operator
import re
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hiremart.functions.columns import ColumnOrName, as_column, quote_identifier


def pivot_columns(
    column: ColumnOrName,
    values: Iterable,
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Any], Column] = operator.eq,
    then_value: Any = 1,
    else_value: Any = 0,
    prefix: str = "",
    suffix: str = "",
    slug: bool = False,
) -> list[Column]:
    """Build one conditional aggregate per value for use in `agg`, so that multiple pivots can share a scan.

    Each aggregates `then_value` where `compare(column, value)` is true and `else_value` otherwise; both may be
    columns. Unlike `GroupedData.pivot`, any comparison works (e.g. `Column.ilike`) and missing cells can be 0.
    With `slug`, output column names are normalized to lowercase identifiers.
    """
    agg_exprs = []
    for value in values:
        name = f"{prefix}{value}{suffix}"
        case_expr = when(compare(as_column(column), value), then_value).otherwise(
            else_value
        )
        agg_exprs.append(
            aggregate(case_expr).alias(_to_identifier(name) if slug else name)
        )
    return agg_exprs


def pivot(
    df: DataFrame,
    group_by: Sequence[str],
    column: ColumnOrName,
    values: Iterable,
    **options: Any,
) -> DataFrame:
    """Pivot to one row per group and one column per value. See `pivot_columns` for the options."""
    return df.groupBy(*group_by).agg(*pivot_columns(column, values, **options))


def unpivot(
    df: DataFrame,
    exclude: Sequence[str] = (),
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot columns into rows, keeping nulls. `exclude` lists the ID columns; columns in `remove` are dropped."""
    skipped_names = {name.lower() for name in (*exclude, *remove)}
    value_cols = [
        col(quote_identifier(name)).cast(cast_to).alias(name)
        for name in df.columns
        if name.lower() not in skipped_names
    ]
    return df.unpivot(
        [quote_identifier(name) for name in exclude], value_cols, field_name, value_name
    )


def _to_identifier(text: str) -> str:
    parts = (
        re.sub(r"\W", "", part, flags=re.ASCII)
        for part in re.split("[ -]+", text.lower())
    )
    name = "_".join(parts)
    return f"_{name}" if name[:1].isdigit() else name
