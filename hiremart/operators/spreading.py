"""Repartition small but compute-intensive inputs to use all cores.

Spark sizes tasks by bytes, so a day of compressed JSON, or a few rows for each of many output files, ends up in
a single task while the other cores sit idle. Large inputs are unchanged, so this never adds a large shuffle.
"""

from pyspark.sql import DataFrame

# Adaptive query execution (AQE) coalesces shuffle partitions up to about this size.
SHUFFLED_BYTES_PER_CORE = 1024 * 1024

# A Parquet row group, often 128 MB, is read by a single task.
SCANNED_BYTES_PER_CORE = 16 * 1024 * 1024


def is_small(df: DataFrame, bytes_per_core: int = SHUFFLED_BYTES_PER_CORE) -> bool:
    """Return whether the optimizer's size estimate per core is below `bytes_per_core`. Does not trigger a job."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes
        < bytes_per_core * df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(
    df: DataFrame, *keys: str, bytes_per_core: int = SHUFFLED_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small DataFrame by `keys` into one partition per core; return a large one unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, *keys) if is_small(df, bytes_per_core) else df
