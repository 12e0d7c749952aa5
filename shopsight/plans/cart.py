"""Cart-abandonment analysis over broker messages, as batch jobs.

Every function takes a DataFrame of messages (``seq``, ``partition``,
``partition_key``, ``enqueued_time``, ``body``), bounded or not: the count
functions are the same ones the streaming jobs run on a stream.  Bodies are
parsed by :mod:`shopsight.functions.events`, JVM-side, and only the payload
fields a job needs are extracted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.events import (abandonment_reason, decode_body, encode_event,
                                        parse_payload, read_objects)
from shopsight.functions.parsing import iso_utc_timestamp, to_finite_double
from shopsight.functions.text import fold_text
from shopsight.functions.timeparts import utc_date, utc_hour_end, utc_hour_start, utc_month
from shopsight.operators.aggregates import top_n, with_share
from shopsight.sources.broker import publish_events
from shopsight.sources.tables import TableSource
from shopsight.sources.workspace import run_folder


def reason_counts(messages: DataFrame) -> DataFrame:
    """Messages per abandonment reason, NULL included; every message counts."""
    return (messages.select(abandonment_reason("body").alias("abandonment_reason"))
                    .groupBy("abandonment_reason").agg(F.count(F.lit(1)).alias("count")))


def top_abandonment_reasons(messages: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most common non-NULL reasons, ranked 1..n; ties by reason text."""
    counts = reason_counts(messages).where(F.col("abandonment_reason").isNotNull())
    ranked = top_n(counts, n, [F.col("count").desc(), F.col("abandonment_reason").asc()])
    return ranked.select("rank", "abandonment_reason", "count")


def _hourly(df: DataFrame, time_col: str) -> DataFrame:
    counts = (df.select(utc_hour_start(time_col).alias("window_start"), "abandonment_reason")
                .groupBy("window_start", "abandonment_reason").agg(F.count(F.lit(1)).alias("count")))
    return counts.select("window_start", utc_hour_end("window_start").alias("window_end"),
                         "abandonment_reason", "count")


def abandonment_trend(messages: DataFrame) -> DataFrame:
    """Messages per UTC hour of broker arrival and reason."""
    return _hourly(messages.select("enqueued_time",
                                   abandonment_reason("body").alias("abandonment_reason")),
                   "enqueued_time")


def _payload_fields(messages: DataFrame, *fields: str) -> DataFrame:
    payload = parse_payload(decode_body("body"))
    cols = []
    for f in fields:
        if f == "sent_at":
            cols.append(iso_utc_timestamp(payload.getField("sent_at")).alias("sent_at"))
        else:
            cols.append(payload.getField(f).alias(f))
    return messages.select("*", *cols)


def abandonment_trend_event_time(messages: DataFrame) -> DataFrame:
    """Messages per UTC hour of the app's send time and reason, however late they arrived."""
    df = _payload_fields(messages, "abandonment_reason", "sent_at").where(F.col("sent_at").isNotNull())
    return _hourly(df, "sent_at")


def late_arrival_report(messages: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival day: messages, those with a send time, late ones and the worst lag."""
    df = _payload_fields(messages, "sent_at")
    lag = F.unix_micros("enqueued_time") - F.unix_micros("sent_at")
    return (df.withColumn("_lag", lag)
              .groupBy(utc_date("enqueued_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.count("sent_at").alias("with_sent_at"),
                   F.count_if(F.col("_lag") > threshold_seconds * 1_000_000).alias("late"),
                   F.max("_lag").alias("_max"))
              .select("day", "messages", "with_sent_at", "late",
                      F.expr("_max div 1000000").alias("max_lag_seconds")))


def top_partition_keys(messages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` senders with the most messages, and their share of all messages."""
    counts = messages.groupBy("partition_key").agg(F.count(F.lit(1)).alias("count"))
    # all messages, NULL keys included, as a scalar subquery of the same plan
    total = counts.select(F.sum("count").cast("double")).scalar()
    ranked = top_n(counts.where(F.col("partition_key").isNotNull()), n,
                   [F.col("count").desc(), F.col("partition_key").asc()])
    return ranked.select("rank", "partition_key", "count", (F.col("count") / total).alias("share"))


def distinct_senders_per_day_approx(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct senders (partition keys) and exact messages per UTC day."""
    return (messages.groupBy(utc_date("enqueued_time").alias("day"))
                    .agg(F.approx_count_distinct("partition_key", rsd).alias("senders"),
                         F.count(F.lit(1)).alias("messages")))


def resend_free(messages: DataFrame) -> DataFrame:
    """Messages without producer resends.

    A message is a resend when its payload carries a readable send time and
    its body bytes equal those of a message with a lower ``seq``.  Messages
    without a send time always count, since different shoppers may send equal
    bodies.  Equal bodies are grouped on their bytes with a partial
    aggregate, so a body repeated many times collapses inside each task.
    """
    df = _payload_fields(messages, "abandonment_reason", "sent_at")
    timed = (df.where(F.col("sent_at").isNotNull())
               .groupBy("body").agg(F.min("seq").alias("seq"),
                                     F.first("abandonment_reason").alias("abandonment_reason")))
    untimed = df.where(F.col("sent_at").isNull()).select("body", "seq", "abandonment_reason")
    return timed.unionByName(untimed)


def cart_abandonment_dedup(messages: DataFrame) -> DataFrame:
    """Reason counts with producer resends removed."""
    return resend_free(messages).groupBy("abandonment_reason").agg(F.count(F.lit(1)).alias("count"))


def partition_hourly_volume(messages: DataFrame) -> DataFrame:
    """Messages, bytes and the seq range per broker partition and UTC hour."""
    return (messages.groupBy("partition", utc_hour_start("enqueued_time").alias("window_start"))
                    .agg(F.count(F.lit(1)).alias("messages"),
                         F.sum(F.octet_length("body").cast("long")).alias("bytes"),
                         F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))


def folded_reason_counts(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Counts per folded reason.

    Raw reasons are counted first, so the Python folding step runs once per
    distinct (keys, raw reason) row of the aggregate, not once per message.
    """
    raw = df.groupBy(*keys, "abandonment_reason").agg(F.count(F.lit(1)).alias("_n"))
    folded = raw.withColumn("reason_key", fold_text("abandonment_reason"))
    return folded.groupBy(*keys, "reason_key").agg(F.sum("_n").alias("count"))


def cart_abandonment_normalized(messages: DataFrame) -> DataFrame:
    """Messages per folded reason (NFKC, trimmed, collapsed spaces, case-folded)."""
    df = messages.select(abandonment_reason("body").alias("abandonment_reason"))
    return folded_reason_counts(df).select("reason_key", "count")


def abandonment_by_cart_completion(messages: DataFrame) -> DataFrame:
    """Messages per (cart-completion habit, reason) with the share within the habit."""
    df = _payload_fields(messages, "cart_completion", "abandonment_reason")
    counts = df.groupBy("cart_completion", "abandonment_reason").agg(F.count(F.lit(1)).alias("count"))
    return with_share(counts, "count", ["cart_completion"])


def satisfaction_by_reason(messages: DataFrame) -> DataFrame:
    """Per reason: messages, messages with a readable rating, and the mean rating."""
    df = _payload_fields(messages, "abandonment_reason", "satisfaction")
    value = to_finite_double("satisfaction")
    return (df.withColumn("_v", value).groupBy("abandonment_reason")
              .agg(F.count(F.lit(1)).alias("messages"), F.count("_v").alias("rated"),
                   F.avg("_v").alias("avg_satisfaction")))


def reason_share_month_over_month(messages: DataFrame) -> DataFrame:
    """Monthly share of each folded reason and its change from the calendar month before.

    Every (month, reason) count also counts as the month after's earlier value,
    so the messages are read once and nothing is joined.
    """
    df = messages.select(utc_month("enqueued_time").alias("month"),
                         abandonment_reason("body").alias("abandonment_reason"))
    none = F.lit(0).cast("long")
    counts = folded_reason_counts(df, ("month",)).select("reason_key", F.inline(F.array(
        F.struct("month", "count", none.alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("count"),
                 F.when(F.col("month").isNotNull(), F.col("count")).alias("before")))))
    month = Window.partitionBy("month")
    shares = (counts.groupBy("month", "reason_key").agg(F.sum("count").alias("count"), F.sum("before").alias("before"))
              .withColumn("share", F.try_divide("count", F.sum("count").over(month)))
              .withColumn("previous_share", F.try_divide("before", F.sum("before").over(month))))
    return shares.where(F.col("count") > 0).select(
        "month", "reason_key", "count", "share", "previous_share",
        (F.col("share") - F.col("previous_share")).alias("share_change"))


def with_problem(messages: DataFrame) -> DataFrame:
    """Adds ``problem``, the first problem of a message's body, NULL for a usable message.

    ``empty``, ``bad_utf8``, ``bad_json`` (not one JSON object) or
    ``missing_reason`` (the exact key is absent or null).
    """
    text = decode_body("body")
    # a generated column is computed once, however often the checks and filters below use it
    read = messages.select("*", F.explode(F.array(read_objects(text))).alias("_objects"))
    payload = parse_payload(text, F.col("_objects"))
    return read.withColumn("problem", (
        F.when(F.octet_length("body") == 0, F.lit("empty"))
         .when(~F.is_valid_utf8(F.col("body").cast("string")), F.lit("bad_utf8"))
         .when(~payload.getField("parsed"), F.lit("bad_json"))
         .when(payload.getField("abandonment_reason").isNull(), F.lit("missing_reason")))).drop("_objects")


def cart_message_quarantine(messages: DataFrame) -> DataFrame:
    """Messages whose payload cannot be used, with the first problem found (see :func:`with_problem`)."""
    return (with_problem(messages).where(F.col("problem").isNotNull())
            .select("seq", "enqueued_time", "problem", decode_body("body").alias("body_text")))


def usable_messages(messages: DataFrame) -> DataFrame:
    """Messages that pass the quarantine checks: the same test as a filter, no join."""
    return with_problem(messages).where(F.col("problem").isNull()).drop("problem")


def split_quarantine(messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Writes unusable messages to ``quarantine_path``; returns the usable ones.

    Works on a stream's micro-batch as well as on a table, so quarantined
    messages go to their own table while valid ones continue to the counts.
    """
    cart_message_quarantine(messages).write.mode("append").parquet(quarantine_path)
    return usable_messages(messages)


def survey_to_events(survey: DataFrame) -> DataFrame:
    """One cart-event JSON message per survey row, in ``value``; nothing is filtered."""
    return survey.select(encode_event(
        F.col("purchase_frequency"), F.col("browsing_frequency"), F.col("cart_completion_frequency"),
        F.col("cart_abandonment_factors"), F.col("shopping_satisfaction")).alias("value"))


# ---------------------------------------------------------------- jobs

def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableSource(spark, source_dir).cart_messages()


def run_cart_abandonment_batch(spark, source_dir):
    return reason_counts(_messages(spark, source_dir))


def run_top_abandonment_reasons(spark, source_dir):
    return top_abandonment_reasons(_messages(spark, source_dir))


def run_abandonment_trend(spark, source_dir):
    return abandonment_trend(_messages(spark, source_dir))


def run_abandonment_trend_event_time(spark, source_dir):
    return abandonment_trend_event_time(_messages(spark, source_dir))


def run_late_arrival_report(spark, source_dir):
    return late_arrival_report(_messages(spark, source_dir))


def run_top_partition_keys(spark, source_dir):
    return top_partition_keys(_messages(spark, source_dir))


def run_distinct_senders_per_day_approx(spark, source_dir):
    return distinct_senders_per_day_approx(_messages(spark, source_dir))


def run_cart_abandonment_dedup_batch(spark, source_dir):
    return cart_abandonment_dedup(_messages(spark, source_dir))


def run_partition_hourly_volume(spark, source_dir):
    return partition_hourly_volume(_messages(spark, source_dir))


def run_cart_abandonment_normalized(spark, source_dir):
    return cart_abandonment_normalized(_messages(spark, source_dir))


def run_abandonment_by_cart_completion(spark, source_dir):
    return abandonment_by_cart_completion(_messages(spark, source_dir))


def run_satisfaction_by_reason(spark, source_dir):
    return satisfaction_by_reason(_messages(spark, source_dir))


def run_reason_share_month_over_month(spark, source_dir):
    return reason_share_month_over_month(_messages(spark, source_dir))


def run_cart_message_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes quarantined messages to their own table and the counts of the others to theirs; returns the former."""
    root = run_folder(spark, "cart_message_quarantine")
    path = os.path.join(root, "quarantine", "cart_messages")
    usable = split_quarantine(_messages(spark, source_dir), path)
    reason_counts(usable).write.parquet(os.path.join(root, "curated", "reason_counts"))
    return spark.read.parquet(path)


def run_survey_to_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes one message per survey row to a text-file message sink; returns the messages."""
    path = os.path.join(run_folder(spark, "survey_to_events"), "messages")
    events = survey_to_events(TableSource(spark, source_dir).survey())
    publish_events(events, "text", path=path, mode="overwrite")
    return spark.read.schema("value string").text(path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

PARTITION_HOURLY_VOLUME_SQL = """SELECT partition,
  timezone('UTC', date_trunc('hour', timezone('UTC', enqueued_time))) AS window_start,
  count(*) AS messages, CAST(sum(octet_length(body)) AS BIGINT) AS bytes,
  min(seq) AS first_seq, max(seq) AS last_seq
FROM cart_messages GROUP BY ALL"""

TOP_PARTITION_KEYS_SQL = """SELECT CAST(row_number() OVER (ORDER BY count DESC, partition_key) AS INTEGER) AS rank,
  partition_key, count, share FROM (
  SELECT partition_key, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
  FROM cart_messages GROUP BY partition_key) WHERE partition_key IS NOT NULL
ORDER BY count DESC, partition_key LIMIT 10"""
