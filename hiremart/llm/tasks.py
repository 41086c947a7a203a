"""Helpers for passing text and models to Python workers and adding UDF results as columns."""

import pickle
import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hiremart.functions.columns import ColumnOrName, as_column


def sanitize_text(text_col: ColumnOrName) -> Column:
    """Make text safe for Python UDFs by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text_col).cast("string")), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column, replacing any existing column of the same name."""
    temp_col = temp_column_name()
    # The explode stops the optimizer from inlining an expensive expression into every filter and column that uses it.
    exploded_df = df.withColumn(temp_col, explode(array(struct_col)))
    return exploded_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in exploded_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def batched_udf(
    function: Callable[..., Any], result_type: str
) -> Callable[..., Column]:
    """Wrap a scalar Python function as a UDF that transfers rows in Arrow batches."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(column.to_pylist() for column in columns))), arrow_type
        )

    apply.__name__ = getattr(function, "__name__", "apply")
    return arrow_udf(apply, spark_type)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    A plain broadcast would pickle the value's class by reference only.
    """

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
