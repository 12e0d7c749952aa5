"""Message-broker sources and sinks for cart events.

A broker is reached through any Spark source or sink format (for example
``kafka`` or an Event Hubs connector) named by the caller together with its
options.  Messages land as one row with the payload in ``body``; Kafka's and
the text source's ``value`` column is exposed under that name.  A folder of
Parquet message files is also a source, which is how landed broker exports
are replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.sources.tables import CART_MESSAGES_SCHEMA


def stream_location(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and options that stream the files at ``path``.

    A file source watches a folder; a single file is streamed as its folder
    restricted to that file name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), {"pathGlobFilter": hpath.getName()}
    return path, {}


def read_events(spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
                path: str | None = None) -> DataFrame:
    """An unbounded stream of broker messages with the payload in ``body``."""
    options = dict(options or {})
    if path:
        path, extra = stream_location(spark, path)
        options.update(extra)
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "parquet":
        reader = reader.schema(CART_MESSAGES_SCHEMA)
    df = reader.load(path) if path else reader.load()
    if "body" not in df.columns and "value" in df.columns:
        df = df.withColumnRenamed("value", "body")
    return df


def read_message_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Streams landed Parquet message files (seq, partition, key, time, body)."""
    opts = {}
    if files_per_batch:
        opts["maxFilesPerTrigger"] = str(files_per_batch)
    return read_events(spark, "parquet", opts, path)


def publish_events(df: DataFrame, fmt: str, options: dict[str, str] | None = None,
                   path: str | None = None, mode: str = "append") -> None:
    """Writes one broker message per row of ``df``.

    ``df`` must hold the payload in ``value`` (and optionally ``key``), as the
    Kafka sink expects.  For a folder sink (``text``, ``parquet``) pass
    ``path``.  The write is distributed: every task sends its own rows.
    """
    writer = df.write.format(fmt).options(**(options or {})).mode(mode)
    if path:
        writer.save(path)
    else:
        writer.save()


def events_as_messages(df: DataFrame, value_col: str = "value", key_col: str | None = None) -> DataFrame:
    """Shapes encoded events like broker messages, so the cart jobs can read them.

    Assigns a broker offset ``seq`` (unique, in the order of ``df``'s
    partitions), partition 0, the optional key and the arrival time of the
    publish, with the payload as UTF-8 bytes in ``body``.
    """
    return df.select(
        F.monotonically_increasing_id().alias("seq"),
        F.lit(0).alias("partition"),
        (F.col(key_col) if key_col else F.lit(None).cast("string")).alias("partition_key"),
        F.current_timestamp().alias("enqueued_time"),
        F.encode(F.col(value_col), "UTF-8").alias("body"),
    )
