"""File sources and sinks: CSV extracts, curated Parquet and zone promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep a raw extract exactly as written: no trimming, and a
# missing value written as the marker \N so that it stays distinct from an
# empty string (which is written as "").  The one cost: a value that is the
# two characters \N itself reads back as missing.
NULL_MARKER = "\\N"
_RAW_CSV_READ = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "nullValue": NULL_MARKER,
                 "mode": "PERMISSIVE", "multiLine": "true"}
_RAW_CSV_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                  "ignoreTrailingWhiteSpace": "false", "nullValue": NULL_MARKER}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False) -> DataFrame:
    """Reads a CSV extract with a header row.

    With ``schema`` the columns get the declared types (all text for raw
    extracts); with ``infer`` Spark infers types in an extra pass over the data,
    which is offered for exploration only.  Empty fields read as NULL.
    """
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


# CSV extracts as they are exchanged: every text quoted and kept exactly, quotes doubled, nothing escaped otherwise.
_EXTRACT_CSV = {"header": "true", "escape": '"', "lineSep": "\n", "nullValue": "", "emptyValue": "",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: A file whose values may hold line breaks is read by one task, so no file is longer.
ROWS_PER_FILE = 500_000


def write_extract_csv(df: DataFrame, path: str) -> None:
    """Replaces the folder at ``path`` with CSV files of text columns; NULL and empty text are both empty fields."""
    (df.write.mode("overwrite").options(**_EXTRACT_CSV, quoteAll="true", maxRecordsPerFile=str(ROWS_PER_FILE)).csv(path))


def read_extract_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads CSV extracts with a header line, all columns as text; an empty field is NULL."""
    rows = spark.read.options(**_EXTRACT_CSV, multiLine="true").schema(schema).csv(path)
    return rows.select(*(F.nullif(F.col(name), F.lit("")).alias(name) for name in schema.names))


def strip_header_names(df: DataFrame) -> DataFrame:
    """Renames columns whose header carries outer spaces (``"Rating_Accuracy "``).

    Such a column can otherwise only be reached with a back-quoted name that
    keeps the space.  Names that would collide after stripping are left as
    they are.
    """
    names = [c.strip(" ") for c in df.columns]
    if len(set(names)) != len(names):
        return df
    return df.toDF(*names)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replaces the Parquet folder at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def promote(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Copies a raw table unchanged into a processed-zone folder (overwrite).

    Parquet keeps types, NULLs and empty strings exactly.  For CSV the writer
    is told not to trim and to mark missing values, so an empty string stays
    distinct from a missing value when read back with :func:`read_promoted_csv`.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**_RAW_CSV_WRITE).csv(path)
    else:
        writer.format(fmt).save(path)


def read_promoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads back a CSV copy written by :func:`promote`."""
    return spark.read.options(**_RAW_CSV_READ).schema(schema).csv(path)


def newest_complete(spark: SparkSession, versions: str) -> str | None:
    """Of the folders that match the pattern ``versions``, the one that was completely written last."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{versions}/_SUCCESS")
    store = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [(mark.getModificationTime(), mark.getPath().getParent().toString()) for mark in store.globStatus(pattern) or ()]
    return max(done)[1] if done else None
