"""Ordered window functions that scale to large or skewed groups.

A standard window sorts each group in a single task, which becomes a bottleneck when the data is skewed or
there is no partition key. `SlicedWindow` splits each group into contiguous slices, processes each slice
independently, and combines only the boundary rows across slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc,
    floor,
    from_json,
    get,
    lag,
    lead,
    lit,
    log1p,
    signum,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from hiremart.functions.arithmetic import or_zero
from hiremart.functions.columns import ColumnOrName, array_literal, as_column
from hiremart.functions.times import period_number
from hiremart.operators.joins import Aggregate

SLICES_PER_CORE = 16
MAX_EVEN_SLICES = 8_192

# JSON serialization truncates timestamps to milliseconds by default.
_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SlicedWindow:
    """Equivalent of `Window.partitionBy(partition_by).orderBy(order_by)` that splits each group by `slice_by`.

    `slice_by` must be non-decreasing along `order_by`, with nulls last. A task then handles one slice, or the
    two boundary rows of each slice in one group. The choice of slices never affects the result.
    """

    partition_by: Sequence[str]
    order_by: Sequence[ColumnOrName]
    slice_by: Column

    def neighbours(
        self,
        df: DataFrame,
        previous: Mapping[str, ColumnOrName] | None = None,
        following: Mapping[str, ColumnOrName] | None = None,
    ) -> DataFrame:
        """Add `lag` columns for `previous` and `lead` columns for `following`, named by the mapping keys."""
        offset_specs = [
            (name, lag(value), "_opens") for name, value in (previous or {}).items()
        ]
        offset_specs += [
            (name, lead(value), "_closes") for name, value in (following or {}).items()
        ]
        sliced_df = self._sliced(
            df, {name: expr.over(self._slice()) for name, expr, _ in offset_specs}
        )
        boundary_window = self._meeting(col("_opens") | col("_closes"))
        offset_cols = {
            name: when(col(boundary_flag), expr.over(boundary_window)).otherwise(
                col(name)
            )
            for name, expr, boundary_flag in offset_specs
        }
        return sliced_df.withColumns(offset_cols).drop("_slice", "_opens", "_closes")

    def preceding(
        self,
        df: DataFrame,
        output_col: str,
        agg_func: Aggregate,
        value: ColumnOrName,
        total: str | None = None,
    ) -> DataFrame:
        """Add `output_col` with the aggregate of `value` over all preceding rows in the group, or null if none exist.

        The ordering must have no ties. If given, `total` names an extra column for the whole group's aggregate.
        """
        full_slice_window = _unbounded_frame(self._slice())
        sliced_df = self._sliced(
            df,
            {
                "_step": lag(value).over(self._slice()),
                "_total": agg_func(value).over(full_slice_window),
            },
        )
        # The first row represents its slice, and its `_step` is seeded with the aggregate of all preceding slices.
        is_first_row = col("_opens")
        first_rows_window = self._meeting(is_first_row)
        preceding_slices_agg = agg_func("_total").over(
            first_rows_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        seeded_df = sliced_df.withColumns(
            {
                "_step": when(is_first_row, preceding_slices_agg).otherwise(
                    col("_step")
                ),
                "_total": when(
                    is_first_row,
                    agg_func("_total").over(_unbounded_frame(first_rows_window)),
                ),
            }
        )
        agg_cols = {
            output_col: agg_func("_step").over(
                self._slice().rowsBetween(Window.unboundedPreceding, 0)
            )
        }
        if total:
            agg_cols[total] = F.max("_total").over(full_slice_window)
        return seeded_df.withColumns(agg_cols).drop(
            "_slice", "_opens", "_closes", "_step", "_total"
        )

    def running_sum(
        self,
        df: DataFrame,
        output_col: str,
        value: ColumnOrName,
        total: str | None = None,
    ) -> DataFrame:
        """Add the inclusive cumulative sum of `value` as `output_col`, and optionally the group's sum as `total`."""
        preceding_sum_df = self.preceding(df, output_col, F.sum, value, total)
        return preceding_sum_df.withColumn(
            output_col, or_zero(output_col) + or_zero(value)
        )

    def _sliced(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        boundary_flags = {
            "_opens": lag(lit(False), default=True).over(self._slice()),
            "_closes": lead(lit(False), default=True).over(self._slice()),
        }
        return df.withColumn("_slice", self.slice_by).withColumns(
            {**boundary_flags, **columns}
        )

    def _slice(self) -> WindowSpec:
        return Window.partitionBy(*self.partition_by, "_slice").orderBy(*self.order_by)

    def _meeting(self, is_boundary: Column) -> WindowSpec:
        """Return an ordered window over each group's boundary rows; other rows stay partitioned by slice."""
        slice_key = when(~is_boundary, struct("_slice"))
        return Window.partitionBy(*self.partition_by, slice_key).orderBy(
            asc_nulls_last("_slice"), desc("_opens")
        )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def hour_slices(timestamp_col: ColumnOrName) -> Column:
    """Return hourly slice IDs, suited to an entity's distinct events, which are naturally spread over time."""
    return period_number(timestamp_col, timedelta(hours=1))


def magnitude_slices(value: ColumnOrName) -> Column:
    """Return log-scale slice IDs. Each slice spans about 1% of its value, so even wide ranges need few slices."""
    return signum(value) * floor(log1p(F.abs(value)) * 100)


def equal_frequency_slices(df: DataFrame, *columns: ColumnOrName) -> Column:
    """Return IDs of similarly sized slices over `columns` (ascending, nulls last), regardless of distribution.

    Boundaries are randomly sampled, which costs a count and a scan. Unlike the bounds of `repartitionByRange`, they
    are literals in the query plan, so a retried task computes the same slices.
    """
    key_parts = [
        part for column in map(as_column, columns) for part in (column.isNull(), column)
    ]
    sort_key = struct(
        *(part.alias(f"part{index}") for index, part in enumerate(key_parts))
    )
    keys_df = df.select(sort_key.alias("key"))
    num_slices = min(
        SLICES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
        MAX_EVEN_SLICES,
    )
    sample_df = keys_df.sample(num_slices / max(num_slices, keys_df.count()), seed=0)
    boundaries_json = sample_df.select(
        to_json(collect_set("key"), _MICROSECOND_TIMESTAMP_FORMATS)
    ).first()[0]
    boundaries = sort_array(
        from_json(
            lit(boundaries_json),
            ArrayType(keys_df.schema["key"].dataType),
            _MICROSECOND_TIMESTAMP_FORMATS,
        )
    )

    def advance(position: Column, stride: Column) -> Column:
        return when(
            get(boundaries, position + stride - 1) <= sort_key, position + stride
        ).otherwise(position)

    # Binary search for the number of boundaries less than or equal to the row's sort key.
    strides = array_literal(
        [2**power for power in range(num_slices.bit_length(), -1, -1)], "int"
    )
    return aggregate(strides, lit(0), advance)


def collapse_runs(
    df: DataFrame, keys: Sequence[str], timestamp_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `tracked_cols` into one numbered `version` (SCD Type 2).

    A version is valid from `valid_from` until `valid_to`, which is the start of the next version or null, and covers
    `row_count` rows. Comparisons are null-safe.
    """
    window = SlicedWindow(keys, [timestamp_col], hour_slices(timestamp_col))
    state = struct(*tracked_cols)
    lag_lead_df = window.neighbours(
        df.select(*keys, timestamp_col, *tracked_cols),
        {"_before": state},
        {"_until": timestamp_col},
    )
    flagged_df = lag_lead_df.withColumn(
        "_changed", (~state.eqNullSafe(col("_before"))).cast("int")
    )
    versioned_df = window.running_sum(flagged_df, "version", "_changed")
    return versioned_df.groupBy(
        *keys, col("version").cast("int").alias("version"), *tracked_cols
    ).agg(
        F.min(timestamp_col).alias("valid_from"),
        when(count("_until") == count("*"), F.max("_until")).alias("valid_to"),
        count("*").alias("row_count"),
    )
