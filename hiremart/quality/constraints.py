"""Batched key and not-null constraint checks that share one scan per table and a single shuffle."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from hiremart.functions.columns import array_literal
from hiremart.operators.unions import union_all
from hiremart.quality.report import Checks

# Key roles: must be unique (_CLAIMS), must match a parent key (_NEEDS), or is a parent key (_OFFERS).
_CLAIMS, _NEEDS, _OFFERS = range(3)

ColumnsByTable = Mapping[str, Sequence[str]]


def constraint_checks(
    tables: Mapping[str, DataFrame],
    required: ColumnsByTable,
    unique: ColumnsByTable,
    unique_together: ColumnsByTable,
    foreign_keys: Sequence[tuple[str, str, str]],
) -> Checks:
    """Build one check per constraint, named `kind:table:column`.

    Failures are counted as in `not_null`, `unique`, `unique_combination` and `relationships`. Columns are keyed by
    table name, and each foreign key is a (child table, column, parent table) tuple.

    Each row emits one entry per applicable check. Entries are counted by key with map-side aggregation, so a
    foreign key is reduced to one row per distinct value, which avoids hot keys.
    """
    check_names: list[str] = []
    entries_by_table: dict[str, list[Column]] = defaultdict(list)

    def add_entry(
        table: str, role: int, columns: Sequence[str], condition: Column
    ) -> None:
        key = array(*(_as_text(tables[table], column) for column in columns))
        entry = struct(
            lit(len(check_names) - 1).alias("number"),
            key.alias("key"),
            lit(role).alias("role"),
        )
        entries_by_table[table].append(when(condition, entry))

    for table, column in _table_column_pairs(required):
        check_names.append(f"not_null:{table}:{column}")
        add_entry(table, _NEEDS, [column], isnull(column))
    for table, column in _table_column_pairs(unique):
        check_names.append(f"unique:{table}:{column}")
        add_entry(table, _CLAIMS, [column], isnotnull(column))
    for table, columns in unique_together.items():
        check_names.append(f"unique_combination:{table}:{'+'.join(columns)}")
        add_entry(table, _CLAIMS, columns, lit(True))
    for table, column, parent in foreign_keys:
        check_names.append(f"relationships:{table}:{column}")
        add_entry(table, _NEEDS, [column], isnotnull(column))
        add_entry(parent, _OFFERS, [column], isnotnull(column))

    entries_df = union_all(
        tables[table].select(inline(array(*entries)))
        for table, entries in entries_by_table.items()
    )
    key_count, child_count, parent_count = (
        count_if(col("role") == role) for role in (_CLAIMS, _NEEDS, _OFFERS)
    )
    failures = (key_count > 1).cast("long") + when(
        parent_count == 0, child_count
    ).otherwise(0)
    failures_df = (
        entries_df.filter(isnotnull("role"))
        .groupBy("number", "key")
        .agg(failures.alias("failures"))
    )
    check_name = array_literal(check_names, "string")[col("number")]
    return Checks(
        check_names,
        failures_df.filter(col("failures") > 0).select(
            check_name.alias("check_name"), "failures"
        ),
    )


def _table_column_pairs(columns_by_table: ColumnsByTable) -> list[tuple[str, str]]:
    return [
        (table, column)
        for table, columns in columns_by_table.items()
        for column in columns
    ]


def _as_text(df: DataFrame, column: str) -> Column:
    # Use epoch microseconds, since distinct timestamps can format to the same string when DST ends.
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    return (unix_micros(column) if is_timestamp else col(column)).cast("string")
