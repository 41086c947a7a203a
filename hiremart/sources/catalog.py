"""Catalog table lookup by name pattern."""

from collections import Counter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hiremart.functions.columns import quote_identifier
from hiremart.operators.bounded import collect_bounded
from hiremart.operators.unions import union_relations

MAX_NAMES = 10_000


def find_tables(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> list[tuple[str, str]]:
    """Return the sorted (schema, table) pairs that match case-insensitive SQL LIKE patterns."""
    schemas = (
        spark.sql("SHOW NAMESPACES")
        .toDF("name")
        .filter(col("name").ilike(schema_pattern))
    )
    table_name = col("tableName")
    is_match = (
        table_name.ilike(table_pattern)
        & ~table_name.ilike(exclude)
        & ~col("isTemporary")
    )
    return sorted(
        (schema, table.tableName)
        for (schema,) in collect_bounded(schemas, MAX_NAMES, "matching schemas")
        for table in collect_bounded(
            spark.sql(f"SHOW TABLES IN {schema}").filter(is_match),
            MAX_NAMES,
            "matching tables",
        )
    )


def find_tables_by_prefix(
    spark: SparkSession, schema: str, prefix: str, exclude: str = ""
) -> list[tuple[str, str]]:
    """Return the tables in `schema` whose names start with `prefix`."""
    return find_tables(spark, schema, f"{prefix}%", exclude)


def union_by_pattern(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
    **options: Any,
) -> DataFrame:
    """Union all matching tables. See `union_relations` for the options.

    Each row is tagged with its lowercase source table name, which is schema-qualified only when names collide.
    """
    matches = find_tables(spark, schema_pattern, table_pattern, exclude)
    if not matches:
        raise LookupError(f"No table matches {schema_pattern}.{table_pattern}.")
    name_counts = Counter(table.lower() for _, table in matches)
    tables = {}
    for schema, table in matches:
        source = table if name_counts[table.lower()] == 1 else f"{schema}.{table}"
        tables[source.lower()] = spark.table(f"{schema}.{quote_identifier(table)}")
    return union_relations(tables, **options)
