"""Helpers for building small tables and comparing results."""

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a crash just before or after the nth call to a function, and assert that the block fails with it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with mock.patch.object(owner, name, inject_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def made_unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite files with zeros so that any attempt to parse them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by removing all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def as_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows in order, with lists as tuples, NaN as 'NaN' and timestamps in UTC."""
    columns = [
        map(_normalize_value, column.to_pylist())
        for column in _as_arrow(result).columns
    ]
    return list(zip(*columns, strict=True))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_counts = Counter(as_tuples(actual))
    expected_counts = Counter(expected)
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    ), f"{len(extra)} unexpected rows, such as {extra[:3]}; {len(missing)} missing rows, such as {missing[:3]}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, column types and rows."""
    actual_table = _as_arrow(actual)
    expected_table = _as_arrow(expected)
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert_rows_equal(actual_table, as_tuples(expected_table))


def list_data_files(folder: str | Path) -> set[Path]:
    """Recursively list the Spark part files in a folder. Every write produces new file names."""
    return set(Path(folder).rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final adaptive plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    return [repr(v) for v in row if not isinstance(v, float)], [
        v for v in row if isinstance(v, float)
    ]


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
