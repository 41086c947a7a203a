"""Parsing of hand-edited CSV files with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    from_csv,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    transform,
)
from pyspark.sql.types import StructType

# A newline ends a record unless it is inside a field that starts with a quote.
_CELL = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD = f"{_CELL}(?:,{_CELL})*+"

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_malformed"}


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` and full `content` of each CSV file in a folder."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
    return files.select(col("_metadata.file_name"), col("value").alias("content"))


def parse_csv(files: DataFrame, schema: str) -> DataFrame:
    """Parse each record after the header into `file_name`, the schema's columns, `record` and `is_rejected`.

    Columns are matched by position, ignoring the header. Empty lines are skipped, empty fields become null and
    whitespace is preserved. Records with the wrong field count or a type mismatch are flagged as rejected.
    """
    lines = regexp_extract_all("content", lit(_RECORD), 0)
    lines = transform(lines, lambda line: regexp_replace(line, r"\r\z", ""))
    records = files.select(
        "file_name", posexplode(array_remove(lines, "")).alias("number", "record")
    )
    # Wrapping from_csv in a generator prevents the optimizer from parsing each column separately.
    fields = inline(
        array(from_csv("record", f"{schema}, _malformed string", _CSV_OPTIONS))
    )
    parsed = records.filter(col("number") > 0).select("file_name", "record", fields)
    columns = StructType.fromDDL(schema).names
    return parsed.select(
        "file_name",
        *columns,
        "record",
        col("_malformed").isNotNull().alias("is_rejected"),
    )
