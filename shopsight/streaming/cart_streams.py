"""Structured Streaming jobs over cart-event messages.

Each ``start_*`` function takes a streaming DataFrame of messages (from
:func:`shopsight.sources.broker.read_events` or a landed message folder), the
output locations and a checkpoint folder, and returns the started queries.
The counting logic is the batch logic of :mod:`shopsight.plans.cart`, so a
stream and a batch over the same messages agree.

The ``run_*`` functions stream a landed message folder to its end with an
``availableNow`` trigger and return the resulting table, for scheduled
catch-up runs and tests.  Restarting any of them with the same checkpoint
resumes after the last committed offset: nothing is counted twice.

Their ``files_per_batch`` is how many message files one micro-batch reads at
most, ``None`` for all that have landed.  It bounds the work between two
commits and leaves the results as they are, except for the watermarked trend:
there the watermark moves between micro-batches, so that job sets no limit
unless asked to.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsight.functions.events import EVENT_FIELDS, abandonment_reason, with_payload
from shopsight.operators.kmeans import Centre, apply_dictionary, assign_nearest
from shopsight.plans.cart import survey_to_events
from shopsight.plans.segmentation import (INDEX_COLUMNS, SEGMENT_COLUMNS, complete_rows,
                                          fitted_dictionary)
from shopsight.sources.broker import events_as_messages, read_message_files
from shopsight.sources.serving import ParquetServingTable, ServingTable
from shopsight.sources.tables import TableSource
from shopsight.sources.workspace import run_folder
from shopsight.streaming.runner import run_to_end, start_snapshot_query

LANDED_COLUMNS = ("seq", "partition", "partition_key", "enqueued_time") + EVENT_FIELDS + (
    "sent_at", "parsed")
# Files per micro-batch, unless the caller says otherwise, where the number does not change the result.
CATCH_UP_FILES_PER_BATCH = 100


def reason_count_result(messages: DataFrame) -> DataFrame:
    """The running count per abandonment reason (a streaming aggregate)."""
    return (messages.select(abandonment_reason("body").alias("abandonment_reason"))
                    .groupBy("abandonment_reason").count())


def start_cart_abandonment_stream(messages: DataFrame, serving: Sequence[ServingTable],
                                  checkpoint: str, mirror: Sequence[ServingTable] = (),
                                  mirror_checkpoint: str | None = None,
                                  available_now: bool = False) -> list[StreamingQuery]:
    """Counts reasons continuously and replaces the serving tables after each micro-batch.

    With ``mirror`` a second, independent query feeds further tables from
    the same result with its own checkpoint, so either sink can be restarted
    or rebuilt without touching the other.  Counts are kept in the state
    store, one entry per distinct reason.  A query keeps the number of state
    partitions it first started with (``spark.sql.shuffle.partitions`` at
    that moment); with few distinct reasons, start it with a small number.
    """
    result = reason_count_result(messages)
    queries = [start_snapshot_query(result, serving, checkpoint, available_now=available_now)]
    if mirror:
        if not mirror_checkpoint:
            raise ValueError("a mirror sink needs its own checkpoint folder")
        queries.append(start_snapshot_query(result, mirror, mirror_checkpoint,
                                            available_now=available_now))
    return queries


def run_cart_abandonment_stream(spark: SparkSession, source_dir: str,
                                files_per_batch: int | None = CATCH_UP_FILES_PER_BATCH) -> DataFrame:
    """Streams the cart messages of a table folder to their end; returns the serving table."""
    root = run_folder(spark, "cart_abandonment_stream")
    serving = ParquetServingTable(os.path.join(root, "serving", "cart_abandonment"))
    mirror = ParquetServingTable(os.path.join(root, "serving", "cart_abandonment_mirror"))
    messages = read_message_files(spark, TableSource(spark, source_dir).path("cart_messages"),
                                  files_per_batch)
    run_to_end(start_cart_abandonment_stream(
        messages, [serving], os.path.join(root, "checkpoints", "counts"), [mirror],
        os.path.join(root, "checkpoints", "mirror"), available_now=True))
    return serving.read(spark)


# ---------------------------------------------------------------- landing

def landed_events(messages: DataFrame) -> DataFrame:
    """Typed, parsed event rows, one per message."""
    return with_payload(messages).select(*LANDED_COLUMNS)


def start_cart_events_landing(messages: DataFrame, events_path: str, checkpoint: str,
                              available_now: bool = False) -> StreamingQuery:
    """Appends parsed events to a Parquet folder.

    The file sink records each committed micro-batch in the folder's log,
    so after a restart every message lands exactly once.
    """
    writer = (landed_events(messages).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(events_path)


def run_cart_events_landing(spark: SparkSession, source_dir: str,
                            files_per_batch: int | None = CATCH_UP_FILES_PER_BATCH) -> DataFrame:
    root = run_folder(spark, "cart_events_landing")
    path = os.path.join(root, "events")
    messages = read_message_files(spark, TableSource(spark, source_dir).path("cart_messages"),
                                  files_per_batch)
    run_to_end([start_cart_events_landing(messages, path, os.path.join(root, "checkpoints", "landing"),
                                          available_now=True)])
    return spark.read.parquet(path)


# ---------------------------------------------------------------- de-duplicated counts

def deduplicated_reasons(messages: DataFrame, horizon: str | None = None) -> DataFrame:
    """Messages with producer resends removed, as a stream or a batch.

    Messages whose payload has a readable send time are de-duplicated on a
    SHA-256 digest of the body bytes (32 bytes of state per distinct body,
    kept in the checkpointed state store); the first arrival counts, which in
    broker order is the lowest offset.  Messages without a send time all
    count.

    Without ``horizon`` the digests are kept for good, which is exact but
    lets the state grow with the number of distinct timed bodies.  With a
    ``horizon`` such as ``"2 days"`` a digest is dropped once the watermark on
    the send time passes it by that much, bounding the state; a resend
    arriving later than the horizon (or a message older than the watermark)
    is then no longer recognised.
    """
    parsed = with_payload(messages).select(
        F.unhex(F.sha2(F.col("body"), 256)).alias("_digest"), "abandonment_reason", "sent_at")
    timed = parsed.where(F.col("sent_at").isNotNull())
    if horizon:
        timed = timed.withWatermark("sent_at", horizon).dropDuplicatesWithinWatermark(["_digest"])
    else:
        timed = timed.dropDuplicates(["_digest"])
    untimed = parsed.where(F.col("sent_at").isNull())
    return timed.unionByName(untimed).select("abandonment_reason")


def start_cart_abandonment_dedup(messages: DataFrame, serving: Sequence[ServingTable],
                                 checkpoint: str, available_now: bool = False,
                                 horizon: str | None = None) -> StreamingQuery:
    """Keeps the serving tables equal to the resend-free reason counts."""
    result = deduplicated_reasons(messages, horizon).groupBy("abandonment_reason").count()
    return start_snapshot_query(result, serving, checkpoint, available_now=available_now)


def run_cart_abandonment_dedup(spark: SparkSession, source_dir: str,
                               files_per_batch: int | None = CATCH_UP_FILES_PER_BATCH) -> DataFrame:
    root = run_folder(spark, "cart_abandonment_dedup")
    serving = ParquetServingTable(os.path.join(root, "serving", "cart_abandonment_dedup"))
    messages = read_message_files(spark, TableSource(spark, source_dir).path("cart_messages"),
                                  files_per_batch)
    run_to_end([start_cart_abandonment_dedup(messages, [serving],
                                             os.path.join(root, "checkpoints", "dedup"),
                                             available_now=True)])
    return serving.read(spark)


# ---------------------------------------------------------------- event-time trend

def watermarked_trend(messages: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly reason counts by send time, final once the watermark passes the hour.

    Events older than the watermark (the latest send time seen minus
    ``lateness``) are dropped; state is kept only for open hours.
    """
    events = with_payload(messages).where(F.col("sent_at").isNotNull())
    counts = (events.withWatermark("sent_at", lateness)
                    .groupBy(F.window("sent_at", "1 hour"), "abandonment_reason").count())
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "abandonment_reason", "count")


def start_abandonment_trend_watermarked(messages: DataFrame, path: str, checkpoint: str,
                                        lateness: str = "2 hours",
                                        available_now: bool = False) -> StreamingQuery:
    """Appends each finalised (hour, reason) count to a Parquet folder."""
    writer = (watermarked_trend(messages, lateness).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def run_abandonment_trend_watermarked_stream(spark: SparkSession, source_dir: str,
                                             files_per_batch: int | None = None) -> DataFrame:
    """Streams the cart messages of a table folder to their end; returns the hours that are final.

    By default all landed files are one micro-batch, in which no event is late,
    so the counts depend neither on the number of files nor on their order.
    With ``files_per_batch`` the watermark moves after that many files, and
    later micro-batches drop the events of hours it has passed.
    """
    root = run_folder(spark, "abandonment_trend_watermarked")
    path = os.path.join(root, "trend")
    messages = read_message_files(spark, TableSource(spark, source_dir).path("cart_messages"),
                                  files_per_batch)
    run_to_end([start_abandonment_trend_watermarked(messages, path,
                                                    os.path.join(root, "checkpoints", "trend"),
                                                    available_now=True)])
    return spark.read.parquet(path)


# ---------------------------------------------------------------- segments of live events

def segment_reason_result(messages: DataFrame, dictionary: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Reason counts per shopper segment of each live event.

    The label dictionary is fitted once from the survey batch and joined to the
    stream.  An event whose answers are missing or unknown to the dictionary gets
    a NULL segment.
    """
    events = (with_payload(messages).select("purchase_frequency", "browsing_frequency",
                                            "cart_completion", "abandonment_reason")
              .withColumnRenamed("cart_completion", "cart_completion_frequency"))
    scored = apply_dictionary(events, dictionary, dict(zip(SEGMENT_COLUMNS, INDEX_COLUMNS)))
    segment = assign_nearest([F.col(c) for c in INDEX_COLUMNS], centres).alias("segment")
    return scored.select(segment, "abandonment_reason").groupBy("segment", "abandonment_reason").count()


def run_segment_reason_counts_stream(spark: SparkSession, source_dir: str,
                                     centres: Sequence[Centre] | None = None,
                                     files_per_batch: int | None = CATCH_UP_FILES_PER_BATCH) -> DataFrame:
    from shopsight.plans.segmentation import DEFAULT_CENTRES

    root = run_folder(spark, "segment_reason_counts_stream")
    src = TableSource(spark, source_dir)
    # fitted once; checkpointed so the stream never rescans the survey
    dictionary = fitted_dictionary(complete_rows(src.survey())).checkpoint(eager=True)
    serving = ParquetServingTable(os.path.join(root, "serving", "segment_reasons"))
    messages = read_message_files(spark, src.path("cart_messages"), files_per_batch)
    result = segment_reason_result(messages, dictionary, centres or DEFAULT_CENTRES)
    run_to_end([start_snapshot_query(result, [serving], os.path.join(root, "checkpoints", "segments"),
                                     available_now=True)])
    return serving.read(spark)


# ---------------------------------------------------------------- survey replay

def publish_survey_events(survey: DataFrame, path: str) -> None:
    """Publishes one message per survey row to a landed message folder.

    The folder gets one file for each partition of the survey.
    """
    messages = events_as_messages(survey_to_events(survey))
    messages.write.mode("overwrite").parquet(path)


def run_survey_replay_stream_counts(spark: SparkSession, source_dir: str,
                                    files_per_batch: int | None = CATCH_UP_FILES_PER_BATCH) -> DataFrame:
    root = run_folder(spark, "survey_replay_stream_counts")
    landed = os.path.join(root, "broker", "survey_events")
    publish_survey_events(TableSource(spark, source_dir).survey(), landed)
    serving = ParquetServingTable(os.path.join(root, "serving", "cart_abandonment"))
    messages = read_message_files(spark, landed, files_per_batch)
    run_to_end(start_cart_abandonment_stream(messages, [serving],
                                             os.path.join(root, "checkpoints", "counts"),
                                             available_now=True))
    return serving.read(spark)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Replayed survey events count exactly like the survey column they carry.
SURVEY_REPLAY_STREAM_COUNTS_SQL = """SELECT cart_abandonment_factors AS abandonment_reason, count(*) AS count
FROM survey_responses GROUP BY cart_abandonment_factors"""
