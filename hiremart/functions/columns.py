"""Helpers for column references and literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote an identifier from a schema or catalog so that it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, since `lit` would make one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
