"""Sessions of senders and silences of broker partitions, streamed in parts and with restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brute import read_rows
from compare import assert_same_bag
from shopsight.sources.broker import read_message_files
from shopsight.streaming import activity
from shopsight.streaming.runner import run_to_end

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def spells(messages, key, gap):
    """(key, first time, last time, greatest seq at the last time, messages), by sorting everything."""
    by_key = defaultdict(list)
    for m in messages:
        if m[key] is not None:
            by_key[m[key]].append((m["enqueued_time"], m["seq"]))
    found = []
    for value, times in by_key.items():
        times.sort()
        start = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or times[i][0] - times[i - 1][0] >= gap:
                found.append((value, times[start][0], *times[i - 1], i - start))
                start = i
    return found


def sessions(messages):
    return [(k, a, b, n) for k, a, b, _, n in spells(messages, "partition_key", dt.timedelta(minutes=30))]


def alerts(messages):
    clock = max(m["enqueued_time"] for m in messages)
    hour = dt.timedelta(hours=1)
    return [(k, b, seq) for k, _, b, seq, _ in spells(messages, "partition", hour) if b + hour <= clock]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_whole_tables(spark, folder):
    messages = read_rows(folder, "cart_messages")
    assert_same_bag(activity.run_sender_sessions_stream(spark, folder), sessions(messages))
    assert_same_bag(activity.run_silent_partition_alerts_stream(spark, folder), alerts(messages))


def invented(*rows):
    """Made-up messages: (minutes after the start, partition, sender)."""
    return [{"seq": i, "partition": p, "partition_key": k, "body": b"",
             "enqueued_time": START + dt.timedelta(minutes=m)} for i, (m, p, k) in enumerate(rows)]


def test_parts_and_restarts_change_nothing(spark, scratch):
    messages = invented((0, 0, "a"), (0, 1, "b"), (20, 0, "a"), (29.9, 1, "b"), (45, 0, "a"), (59.9, 1, "b"),
                        (75, 0, "a"), (75, 0, None), (119.8, 0, "b"), (119.9, 0, "a"), (180, 2, "a"), (300, 2, "a"),
                        (300, 0, "b"), (301, 1, "b"), (360, 2, "a"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    jobs = {"partition_key": "30 minutes", "partition": "1 hour"}
    place = lambda key, what: os.path.join(scratch, key, what)
    for part in range(0, len(messages), 5):
        for i in range(part, part + 5):
            path = os.path.join(landing, f"{i:02d}.parquet")
            types = pa.schema([("seq", pa.int64()), ("partition", pa.int32()), ("partition_key", pa.string()),
                               ("body", pa.binary()), ("enqueued_time", pa.timestamp("us", "UTC"))])
            pq.write_table(pa.Table.from_pylist([messages[i]], types), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # files are read in order of their times
        for key, gap in jobs.items():
            stream = read_message_files(spark, landing, files_per_batch=2)
            run_to_end([activity.start_spells(stream, key, gap, place(key, "out"), place(key, "checkpoint"),
                                              available_now=True)])
        so_far = messages[:part + 5]
        assert_same_bag(activity.sender_sessions(spark, place("partition_key", "out"), place("partition_key", "checkpoint")),
                        sessions(so_far))
        assert_same_bag(activity.silence_alerts(spark, place("partition", "out"), place("partition", "checkpoint")),
                        alerts(so_far))
    # partition 1 fell silent at 59.9 minutes
    assert (1, START + dt.timedelta(minutes=59.9), 5) in alerts(messages)
    # the silence is appended by the stream itself, before the partition speaks again
    assert activity.finished_spells(spark, "partition", place("partition", "out")).where("partition = 1").count() == 1
