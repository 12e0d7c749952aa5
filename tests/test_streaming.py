"""Streaming jobs: equal to the batch result, across micro-batches and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from compare import assert_same_bag, spark_rows
from shopsight.plans import cart, inventory_reports, supply_chain
from shopsight.sources.broker import read_message_files
from shopsight.sources.serving import ParquetServingTable
from shopsight.sources.tables import (INVENTORY_RAW_SCHEMA, ORDERS_RAW_SCHEMA, TableSource)
from shopsight.streaming import cart_streams, supply_streams
from shopsight.streaming.runner import run_to_end


def _split(table_path: str, out_dir: str, parts: int, order: str | None = None) -> list[str]:
    """Writes the rows of one Parquet file as ``parts`` files (in ``order`` when given)."""
    table = pq.read_table(table_path)
    if order:
        table = table.sort_by(order)
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _stage(files, landing, first, last):
    os.makedirs(landing, exist_ok=True)
    for f in files[first:last]:
        shutil.copy(f, landing)


def test_stream_count_equals_batch_across_restart(spark, folder, scratch):
    files = _split(os.path.join(folder, "cart_messages.parquet"), os.path.join(scratch, "parts"), 5, "seq")
    landing = os.path.join(scratch, "landing")
    serving = ParquetServingTable(os.path.join(scratch, "serving"))
    mirror = ParquetServingTable(os.path.join(scratch, "mirror"))
    ck, mck = os.path.join(scratch, "ck"), os.path.join(scratch, "mck")
    for first, last in ((0, 2), (2, 5)):
        _stage(files, landing, first, last)
        stream = read_message_files(spark, landing, files_per_batch=1)
        run_to_end(cart_streams.start_cart_abandonment_stream(stream, [serving], ck, [mirror], mck,
                                                              available_now=True))
    batch = spark_rows(cart.reason_counts(TableSource(spark, folder).cart_messages()))
    assert_same_bag(serving.read(spark), batch)
    assert_same_bag(mirror.read(spark), batch)
    # a run with nothing new leaves the counts as they are
    stream = read_message_files(spark, landing, files_per_batch=1)
    run_to_end(cart_streams.start_cart_abandonment_stream(stream, [serving], ck, available_now=True))
    assert_same_bag(serving.read(spark), batch)


def test_dedup_stream_equals_batch(spark, folder, scratch):
    files = _split(os.path.join(folder, "cart_messages.parquet"), os.path.join(scratch, "parts"), 4, "seq")
    landing = os.path.join(scratch, "landing")
    serving = ParquetServingTable(os.path.join(scratch, "serving"))
    ck = os.path.join(scratch, "ck")
    for first, last in ((0, 1), (1, 4)):
        _stage(files, landing, first, last)
        stream = read_message_files(spark, landing, files_per_batch=1)
        run_to_end([cart_streams.start_cart_abandonment_dedup(stream, [serving], ck, available_now=True)])
    batch = spark_rows(cart.cart_abandonment_dedup(TableSource(spark, folder).cart_messages()))
    assert_same_bag(serving.read(spark), batch)


def _dedup_with_horizon(spark, folder, scratch, horizon):
    files = _split(os.path.join(folder, "cart_messages.parquet"), os.path.join(scratch, "parts"), 3, "seq")
    landing = os.path.join(scratch, "landing")
    _stage(files, landing, 0, 3)
    serving = ParquetServingTable(os.path.join(scratch, f"serving-{horizon}"))
    stream = read_message_files(spark, landing, files_per_batch=1)
    run_to_end([cart_streams.start_cart_abandonment_dedup(
        stream, [serving], os.path.join(scratch, f"ck-{horizon}"), available_now=True, horizon=horizon)])
    return dict(spark_rows(serving.read(spark)))


def test_dedup_horizon_longer_than_the_data_is_exact(spark, folder, scratch):
    # the tables span two years, so nothing falls behind a 1000-day watermark
    got = _dedup_with_horizon(spark, folder, scratch, "1000 days")
    exact = dict(spark_rows(cart.cart_abandonment_dedup(TableSource(spark, folder).cart_messages())))
    assert got == exact


def test_dedup_short_horizon_only_drops(spark, folder, scratch):
    got = _dedup_with_horizon(spark, folder, scratch, "1 hour")
    everything = dict(spark_rows(cart.reason_counts(TableSource(spark, folder).cart_messages())))
    untimed = dict(spark_rows(cart.reason_counts(
        cart._payload_fields(TableSource(spark, folder).cart_messages(), "sent_at")
        .where("sent_at IS NULL"))))
    for reason, n in got.items():
        assert untimed.get(reason, 0) <= n <= everything[reason]


def test_landing_adds_each_message_once(spark, folder, scratch):
    files = _split(os.path.join(folder, "cart_messages.parquet"), os.path.join(scratch, "parts"), 3, "seq")
    landing = os.path.join(scratch, "landing")
    events = os.path.join(scratch, "events")
    ck = os.path.join(scratch, "ck")
    for first, last in ((0, 1), (1, 3), (3, 3)):
        _stage(files, landing, first, last)
        stream = read_message_files(spark, landing, files_per_batch=1)
        run_to_end([cart_streams.start_cart_events_landing(stream, events, ck, available_now=True)])
    landed = spark.read.parquet(events)
    batch = cart_streams.landed_events(TableSource(spark, folder).cart_messages())
    assert landed.count() == landed.select("seq").distinct().count()
    assert_same_bag(landed, spark_rows(batch))


def test_landing_matches_message_rules(spark, folder):
    import brute

    want = []
    for m in brute.read_rows(folder, "cart_messages"):
        fields, ok = brute.parse_body(m["body"])
        want.append((m["seq"], m["partition"], m["partition_key"], brute.utc(m["enqueued_time"]),
                     *(fields.get(k) for k in ("purchase_frequency", "browsing_frequency",
                                               "cart_completion", "abandonment_reason", "satisfaction")),
                     brute.iso_instant(fields.get("sent_at")), ok))
    got = cart_streams.landed_events(TableSource(spark, folder).cart_messages())
    assert_same_bag(got, want)


def test_orders_stream_equals_batch(spark, folder, scratch):
    files = _split(os.path.join(folder, "orders_raw.parquet"), os.path.join(scratch, "parts"), 4)
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "curated")
    ck = os.path.join(scratch, "ck")
    for first, last in ((0, 3), (3, 4)):
        _stage(files, landing, first, last)
        raw = supply_streams.read_raw_stream(spark, landing, ORDERS_RAW_SCHEMA, files_per_batch=2)
        run_to_end([supply_streams.start_orders_stream_curate(raw, out, ck, available_now=True)])
    batch = supply_chain.curate_orders(TableSource(spark, folder).orders_raw())
    assert_same_bag(spark.read.parquet(out), spark_rows(batch))


def test_inventory_upsert_equals_current_in_any_order(spark, folder, scratch):
    # arrival order: reversed and shuffled file order, several batches, one restart
    files = _split(os.path.join(folder, "inventory_raw.parquet"), os.path.join(scratch, "parts"), 5)
    files = [files[i] for i in (4, 1, 3, 0, 2)]
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    ck = os.path.join(scratch, "ck")
    for first, last in ((0, 2), (2, 5)):
        for i, f in enumerate(files[first:last], start=first):
            os.makedirs(landing, exist_ok=True)
            shutil.copy(f, os.path.join(landing, f"arrival-{i:03d}.parquet"))
        raw = supply_streams.read_raw_stream(spark, landing, INVENTORY_RAW_SCHEMA, files_per_batch=1)
        run_to_end([supply_streams.start_inventory_stream_upsert(raw, state, ck, available_now=True)])
    current = supply_streams.read_current_inventory(spark, state)
    want = inventory_reports.inventory_current(TableSource(spark, folder).inventory_raw())
    assert_same_bag(current.select(*inventory_reports.CURRENT_COLUMNS),
                    spark_rows(want.select(*inventory_reports.CURRENT_COLUMNS)))


def test_survey_replay_equals_survey_column(spark, folder):
    import brute
    from collections import Counter

    want = Counter(r["cart_abandonment_factors"] for r in brute.read_rows(folder, "survey_responses"))
    assert_same_bag(cart_streams.run_survey_replay_stream_counts(spark, folder), list(want.items()))


def test_watermarked_trend_is_final_and_counts_match(spark, folder):
    got = cart_streams.run_abandonment_trend_watermarked_stream(spark, folder)
    batch = {(r[0], r[2]): r[3] for r in spark_rows(cart.run_abandonment_trend_event_time(spark, folder))}
    rows = spark_rows(got)
    assert len(rows) == len({(r[0], r[2]) for r in rows})
    # appended hours never exceed what the whole table holds for them
    for start, _, reason, n in rows:
        assert n <= batch[(start, reason)]


def test_watermarked_trend_of_many_files_is_that_of_one(spark, data_root, scratch):
    """The newest messages land first, in many more files than the other jobs read at once."""
    source = os.path.join(data_root, "sf0.001")
    newest_first = pq.read_table(os.path.join(source, "cart_messages.parquet")).sort_by([("enqueued_time", "descending")])
    landing = os.path.join(scratch, "cart_messages.parquet")
    os.makedirs(landing)
    for i, start in enumerate(range(0, newest_first.num_rows, 3)):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(newest_first.slice(start, 3), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    # a watermark drops events from the second micro-batch after the one that moved it
    assert len(os.listdir(landing)) > 2 * cart_streams.CATCH_UP_FILES_PER_BATCH
    want = spark_rows(cart_streams.run_abandonment_trend_watermarked_stream(spark, source))
    assert_same_bag(cart_streams.run_abandonment_trend_watermarked_stream(spark, scratch), want)
    limited = cart_streams.run_abandonment_trend_watermarked_stream(
        spark, scratch, files_per_batch=cart_streams.CATCH_UP_FILES_PER_BATCH)
    assert limited.count() < len(want)


def test_inventory_upsert_with_many_buckets_touches_few(spark, folder, scratch):
    # many buckets: each small batch rewrites only the buckets it touches
    files = _split(os.path.join(folder, "inventory_raw.parquet"), os.path.join(scratch, "parts"), 6)
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    ck = os.path.join(scratch, "ck")
    for first, last in ((0, 3), (3, 6)):
        _stage(files, landing, first, last)
        raw = supply_streams.read_raw_stream(spark, landing, INVENTORY_RAW_SCHEMA, files_per_batch=1)
        run_to_end([supply_streams.start_inventory_stream_upsert(raw, state, ck, available_now=True,
                                                                 buckets=997)])
    current = supply_streams.read_current_inventory(spark, state)
    want = inventory_reports.inventory_current(TableSource(spark, folder).inventory_raw())
    assert_same_bag(current, spark_rows(want.select(*inventory_reports.CURRENT_COLUMNS)))
    versions = sorted(os.listdir(state))
    assert len(versions) == 6
    assert len(os.listdir(os.path.join(state, versions[-1]))) < 997


def test_segment_reason_counts_stream(spark, folder):
    from collections import Counter

    import brute
    import numpy as np
    from shopsight.plans import segmentation as sg

    kept = [r for r in brute.read_rows(folder, "survey_responses")
            if all(r[c] is not None for c in sg.KEPT_COLUMNS)]
    index = {}
    for c in sg.SEGMENT_COLUMNS:
        counts = Counter(r[c] for r in kept)
        order = sorted(counts, key=lambda label: (-counts[label], label.encode("utf-8")))
        index[c] = {label: float(i) for i, label in enumerate(order)}
    centres = np.array(sg.DEFAULT_CENTRES)
    want = Counter()
    for m in brute.read_rows(folder, "cart_messages"):
        f, _ = brute.parse_body(m["body"])
        values = [f.get("purchase_frequency"), f.get("browsing_frequency"), f.get("cart_completion")]
        idx = [index[c].get(v) if v is not None else None for c, v in zip(sg.SEGMENT_COLUMNS, values)]
        seg = None
        if None not in idx:
            seg = int(((np.array(idx)[None, :] - centres) ** 2).sum(1).argmin())
        want[(seg, f.get("abandonment_reason"))] += 1
    got = cart_streams.run_segment_reason_counts_stream(spark, folder)
    assert_same_bag(got, [(s, r, n) for (s, r), n in want.items()])
