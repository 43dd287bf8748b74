"""CSV exports: typed reads of saved-index files and round-trip-safe writes.

Text is written and read without trimming, so leading and trailing spaces
survive.  Folders written here mark null as \\N and empty text as "", so the
two stay distinct; text that begins with a backslash gets another one in the
file.  Exports from elsewhere use an empty field for null.  Writes go to a new
version folder and replace the visible copy only when complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sources import versioned

NULL_MARK = "\\N"

# Text may hold line breaks, so one task reads a whole file; this keeps files small.
ROWS_PER_FILE = 1_000_000

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARK,
    "emptyValue": '""',
    "quoteAll": "false",
    "escape": '"',
}

EXPORT_READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "escape": '"',
    "mode": "FAILFAST",
}

READ_OPTIONS = dict(EXPORT_READ_OPTIONS, nullValue=NULL_MARK, multiLine="true")

INDEX_COLUMN = "_saved_index"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, saved_index: bool = True) -> DataFrame:
    """Read a CSV export with a header using a declared schema.

    With ``saved_index`` the file's first column is a saved row index (its
    header is empty); it is declared as BIGINT and dropped.
    """
    fields = list(schema.fields)
    if saved_index:
        fields = [T.StructField(INDEX_COLUMN, T.LongType(), True)] + fields
    reader = spark.read.schema(T.StructType(fields)).options(**EXPORT_READ_OPTIONS)
    df = reader.csv(path)
    return df.drop(INDEX_COLUMN) if saved_index else df


def _text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def write_csv_folder(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new CSV version under ``root`` (header, no index)."""
    marked = df.withColumns({c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c))
                             for c in _text_columns(df.schema)})
    return versioned.write_version(marked, root, fmt="csv", options=dict(CSV_OPTIONS, maxRecordsPerFile=str(ROWS_PER_FILE)))


def read_csv_folder(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The current complete CSV version under ``root``, every text as it was written."""
    df = versioned.read_latest(spark, root, schema=schema, fmt="csv", options=READ_OPTIONS)
    if df is None:
        return None
    return df.withColumns({c: F.when(F.col(c).startswith("\\"), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c))
                           for c in _text_columns(schema)})
