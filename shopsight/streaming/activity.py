"""When senders are active and when broker partitions fall silent, as streaming jobs.

Both jobs cut the messages of a key into spells: a spell ends when no further
message follows within a gap.  Spells are session windows, so the stream keeps only
those that may still go on, in its checkpoint.  A finished spell is appended to a
Parquet folder exactly once, also across restarts.

Messages should arrive in order of ``enqueued_time``.  One that comes more than
``lateness`` after later ones may find its spell finished and start another.
Within one micro-batch any order gives the same spells.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsight.sources.broker import read_message_files
from shopsight.sources.tables import CART_MESSAGES_SCHEMA, TableSource
from shopsight.sources.workspace import run_folder
from shopsight.streaming.runner import run_to_end

SESSION_GAP = "30 minutes"
SILENCE = "1 hour"
LATENESS = "1 second"
MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def start_spells(messages: DataFrame, key: str, gap: str, path: str, checkpoint: str,
                 lateness: str = LATENESS, available_now: bool = False) -> StreamingQuery:
    """Appends each finished spell of every ``key`` to the Parquet folder ``path``.

    Messages with a NULL key are left out.  A message ``gap`` or more after the one
    before it begins a new spell.  Tasks merge their own messages into spells before
    the exchange, so a key with most of the messages sends no more rows than others.
    """
    # a window that ends just as the next message comes would take it in
    window = F.session_window("enqueued_time", f"{gap} -1 microseconds")
    spells = (messages.where(F.col(key).isNotNull()).withWatermark("enqueued_time", lateness)
              .groupBy(key, window.alias("spell"))
              .agg(F.max(F.struct("enqueued_time", "seq")).alias("last"), F.count("*").alias("messages"))
              .select(key, F.col("spell.start").alias("first_time"), F.col("last.enqueued_time").alias("last_time"),
                      F.col("last.seq").alias("last_seq"), "messages"))
    writer = spells.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = messages.sparkSession.conf
    before = conf.get(MERGE_EARLY)
    conf.set(MERGE_EARLY, "true")  # a query keeps the settings it was started with
    try:
        return writer.start(path)
    finally:
        conf.set(MERGE_EARLY, before)


def finished_spells(spark: SparkSession, key: str, path: str) -> DataFrame:
    """(key, first_time, last_time, last_seq, messages) of the spells that are over."""
    kind = CART_MESSAGES_SCHEMA[key].dataType.simpleString()
    return spark.read.schema(f"{key} {kind}, first_time timestamp, last_time timestamp, last_seq bigint, "
                             "messages bigint").parquet(path)


def open_spells(spark: SparkSession, key: str, checkpoint: str) -> DataFrame:
    """The spells that may still go on, with the same columns, from the last committed micro-batch.

    Read them while no micro-batch is running, or a spell may be both here and finished.
    """
    return spark.read.format("statestore").load(checkpoint).select(
        f"value.{key}", F.col("value.session_window.start").alias("first_time"),
        F.col("value.max.enqueued_time").alias("last_time"), F.col("value.max.seq").alias("last_seq"),
        F.col("value.count").alias("messages"))


def sender_sessions(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Every sender's sessions so far: partition_key, session_start, session_end, messages."""
    spells = finished_spells(spark, "partition_key", path).unionByName(open_spells(spark, "partition_key", checkpoint))
    return spells.select("partition_key", F.col("first_time").alias("session_start"),
                         F.col("last_time").alias("session_end"), "messages")


def silence_alerts(spark: SparkSession, path: str, checkpoint: str, silence: str = SILENCE) -> DataFrame:
    """One row for each silence of a broker partition: partition, silent_since, last_seq.

    A finished spell is an alert by itself.  Of the open ones, those are added that
    the latest message of any partition shows to be over: the stream finishes a spell
    only ``lateness`` later.
    """
    still_open = open_spells(spark, "partition", checkpoint)
    clock = still_open.agg(F.max("last_time")).first()[0]
    silent = still_open.where(F.col("last_time") + F.expr(f"interval {silence}") <= F.lit(clock))
    return (finished_spells(spark, "partition", path).unionByName(silent)
            .select("partition", F.col("last_time").alias("silent_since"), "last_seq"))


def _stream_to_end(spark: SparkSession, source_dir: str, job: str, key: str, gap: str,
                   files_per_batch: int | None) -> tuple[str, str]:
    root = run_folder(spark, job)
    path, checkpoint = os.path.join(root, "spells"), os.path.join(root, "checkpoints", "spells")
    messages = read_message_files(spark, TableSource(spark, source_dir).path("cart_messages"), files_per_batch)
    run_to_end([start_spells(messages, key, gap, path, checkpoint, available_now=True)])
    return path, checkpoint


def run_sender_sessions_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streams the cart messages of a table folder to their end; returns all sessions, open ones included.

    All landed files are one micro-batch unless ``files_per_batch`` is set, which
    needs files that landed in order of time.
    """
    return sender_sessions(spark, *_stream_to_end(spark, source_dir, "sender_sessions_stream", "partition_key",
                                                  SESSION_GAP, files_per_batch))


def run_silent_partition_alerts_stream(spark: SparkSession, source_dir: str,
                                       files_per_batch: int | None = None) -> DataFrame:
    """Streams the cart messages of a table folder to their end; returns all alerts raised by then.

    ``files_per_batch`` is as in :func:`run_sender_sessions_stream`.
    """
    return silence_alerts(spark, *_stream_to_end(spark, source_dir, "silent_partition_alerts_stream", "partition",
                                                 SILENCE, files_per_batch))
