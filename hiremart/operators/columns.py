"""Schema-driven column projections."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StringType, StructType

from hiremart.functions.columns import quote_identifier


def star(
    df: DataFrame,
    exclude: Iterable[str] = (),
    prefix: str = "",
    suffix: str = "",
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select all columns except those in `exclude`, in schema order, optionally renaming them.

    Columns in `rename` use the mapped name; the others get `prefix` and `suffix`. Name matching is
    case-insensitive, and names missing from the schema are ignored.
    """
    excluded = {name.lower() for name in exclude}
    aliases = {old.lower(): new for old, new in (rename or {}).items()}
    selected = [name for name in df.columns if name.lower() not in excluded]
    return df.select(
        *(
            col(quote_identifier(name)).alias(
                aliases.get(name.lower(), f"{prefix}{name}{suffix}")
            )
            for name in selected
        )
    )


def nullcheck_table(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings with null in the given string columns (all by default). Whitespace is not trimmed."""
    selected = {name.lower() for name in (df.columns if columns is None else columns)}
    return df.withColumns(
        {
            field.name: nullif(col(quote_identifier(field.name)), lit(""))
            for field in df.schema
            if isinstance(field.dataType, StringType) and field.name.lower() in selected
        }
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(null_cols).limit(0)
