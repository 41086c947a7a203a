"""Read the corpus tables (`documents`, `labels` and `embeddings`) from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from hiremart.operators.spreading import SCANNED_BYTES_PER_CORE, repartition_if_small
from hiremart.session import apply_missing_settings
from hiremart.sources.inputs import read_input

# A Python worker uses several times its batch size in memory, and Spark's default of 64 MB is meant for narrow rows.
CORPUS_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table of texts or vectors and prepare it as job input."""
    return prepare_job_input(read_input(spark, data_dir, table))


def prepare_job_input(df: DataFrame) -> DataFrame:
    """Apply any unset `CORPUS_SETTINGS` to the session, and repartition small inputs with fewer files than cores."""
    spark = df.sparkSession
    apply_missing_settings(spark, CORPUS_SETTINGS)
    repartitioned = repartition_if_small(df, bytes_per_core=SCANNED_BYTES_PER_CORE)
    if (
        repartitioned is df
        or len(df.inputFiles()) >= spark.sparkContext.defaultParallelism
    ):
        return df
    return repartitioned


def in_fold(n_folds: int, fold: int, key_col: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the key as a string, modulo `n_folds`, equals `fold`. False for a null key."""
    return (crc32(col(key_col).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
