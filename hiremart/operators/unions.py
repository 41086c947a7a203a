"""Union DataFrames with different schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hiremart.functions.columns import quote_identifier


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_relations(
    relations: Mapping[str, DataFrame],
    column_override: Mapping[str, str] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    source_column: str | None = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union named relations by case-insensitive column name, keeping duplicates.

    Columns appear in first-seen order and use their first-seen type, unless `column_override` specifies another.
    Select columns with either `include` or `exclude`. `where` filters each relation before its columns are
    cast. Unless None, `source_column` is added as the first column and holds each row's source relation name.
    """
    if include and exclude:
        raise ValueError("Give either include or exclude, not both.")
    all_fields = {}
    for df in relations.values():
        for field in df.schema:
            all_fields.setdefault(field.name.lower(), field)
    selected_names = {name.lower() for name in include or all_fields} - {
        name.lower() for name in exclude
    }
    fields = {key: field for key, field in all_fields.items() if key in selected_names}
    if not fields:
        raise ValueError("No column is left to stack.")
    type_overrides = {
        name.lower(): data_type for name, data_type in (column_override or {}).items()
    }

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        cols_by_name = {
            column.lower(): col(quote_identifier(column)) for column in df.columns
        }
        source_cols = [lit(name).alias(source_column)] if source_column else []
        aligned_cols = [
            cols_by_name.get(key, lit(None))
            .cast(type_overrides.get(key, field.dataType))
            .alias(field.name)
            for key, field in fields.items()
        ]
        return (df if where is None else df.filter(where)).select(
            *source_cols, *aligned_cols
        )

    return union_all(align_schema(name, df) for name, df in relations.items())
