"""Cart-message jobs against row-by-row Python restatements of their rules."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

import brute
from compare import assert_same_bag
from shopsight.plans import cart

TABLES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=TABLES)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def messages(folder):
    return brute.read_rows(folder, "cart_messages")


def _hour(ts):
    ts = brute.utc(ts)
    return ts.replace(minute=0, second=0, microsecond=0)


def test_reason_counts(spark, folder, messages):
    want = Counter(brute.reason(m["body"]) for m in messages)
    assert_same_bag(cart.run_cart_abandonment_batch(spark, folder), list(want.items()))


def test_top_reasons(spark, folder, messages):
    counts = Counter(brute.reason(m["body"]) for m in messages)
    ranked = sorted(((r, n) for r, n in counts.items() if r is not None), key=lambda x: (-x[1], x[0]))
    want = [(i + 1, r, n) for i, (r, n) in enumerate(ranked[:5])]
    got = [tuple(r) for r in cart.run_top_abandonment_reasons(spark, folder).orderBy("rank").collect()]
    assert got == want


def test_hourly_trend_by_arrival(spark, folder, messages):
    want = Counter((_hour(m["enqueued_time"]), brute.reason(m["body"])) for m in messages)
    rows = [(h, h + dt.timedelta(hours=1), r, n) for (h, r), n in want.items()]
    assert_same_bag(cart.run_abandonment_trend(spark, folder), rows)


def test_hourly_trend_by_send_time(spark, folder, messages):
    want = Counter()
    for m in messages:
        fields, _ = brute.parse_body(m["body"])
        sent = brute.iso_instant(fields.get("sent_at"))
        if sent is not None:
            want[(_hour(sent), fields.get("abandonment_reason"))] += 1
    rows = [(h, h + dt.timedelta(hours=1), r, n) for (h, r), n in want.items()]
    assert_same_bag(cart.run_abandonment_trend_event_time(spark, folder), rows)


def test_late_arrivals(spark, folder, messages):
    days = defaultdict(lambda: [0, 0, 0, None])
    for m in messages:
        arrived = brute.utc(m["enqueued_time"])
        d = days[arrived.date()]
        d[0] += 1
        fields, _ = brute.parse_body(m["body"])
        sent = brute.iso_instant(fields.get("sent_at"))
        if sent is None:
            continue
        lag = arrived - sent
        d[1] += 1
        if lag > dt.timedelta(hours=1):
            d[2] += 1
        micros = (lag.days * 86400 + lag.seconds) * 1_000_000 + lag.microseconds
        secs = int(micros / 1_000_000) if micros >= 0 else -int(-micros // 1_000_000)
        d[3] = secs if d[3] is None else max(d[3], secs)
    rows = [(day, *v) for day, v in days.items()]
    assert_same_bag(cart.run_late_arrival_report(spark, folder), rows)


def test_distinct_senders_within_error(spark, folder, messages):
    exact = defaultdict(set)
    totals = Counter()
    for m in messages:
        day = brute.utc(m["enqueued_time"]).date()
        totals[day] += 1
        if m["partition_key"] is not None:
            exact[day].add(m["partition_key"])
    got = {r["day"]: r for r in cart.run_distinct_senders_per_day_approx(spark, folder).collect()}
    assert set(got) == set(totals)
    for day, n in totals.items():
        assert got[day]["messages"] == n
        true = len(exact[day])
        assert abs(got[day]["senders"] - true) <= max(1, 0.05 * true)


def test_dedup_counts(spark, folder, messages):
    seen = set()
    want = Counter()
    for m in sorted(messages, key=lambda m: m["seq"]):
        fields, _ = brute.parse_body(m["body"])
        if brute.iso_instant(fields.get("sent_at")) is not None:
            if m["body"] in seen:
                continue
            seen.add(m["body"])
        want[fields.get("abandonment_reason")] += 1
    assert_same_bag(cart.run_cart_abandonment_dedup_batch(spark, folder), list(want.items()))


def test_normalized_reasons(spark, folder, messages):
    want = Counter(brute.fold(brute.reason(m["body"])) for m in messages)
    got = cart.run_cart_abandonment_normalized(spark, folder)
    assert_same_bag(got, list(want.items()))
    assert sum(r["count"] for r in got.collect()) == len(messages)


def test_reason_by_cart_completion(spark, folder, messages):
    pairs = Counter()
    for m in messages:
        f, _ = brute.parse_body(m["body"])
        pairs[(f.get("cart_completion"), f.get("abandonment_reason"))] += 1
    totals = Counter()
    for (c, _), n in pairs.items():
        totals[c] += n
    rows = [(c, r, n, n / totals[c]) for (c, r), n in pairs.items()]
    assert_same_bag(cart.run_abandonment_by_cart_completion(spark, folder), rows)


def test_satisfaction_by_reason(spark, folder, messages):
    groups = defaultdict(list)
    for m in messages:
        f, _ = brute.parse_body(m["body"])
        groups[f.get("abandonment_reason")].append(brute.to_double(f.get("satisfaction")))
    rows = []
    for r, vals in groups.items():
        good = [v for v in vals if brute.isfinite(v)]
        rows.append((r, len(vals), len(good), sum(good) / len(good) if good else None))
    assert_same_bag(cart.run_satisfaction_by_reason(spark, folder), rows)


def test_reason_share_month_over_month(spark, folder, messages):
    counts = Counter()
    months = Counter()
    for m in messages:
        month = brute.utc(m["enqueued_time"]).date().replace(day=1)
        counts[(month, brute.fold(brute.reason(m["body"])))] += 1
        months[month] += 1

    def previous(month):
        return (month.replace(year=month.year - 1, month=12) if month.month == 1
                else month.replace(month=month.month - 1))

    rows = []
    for (month, key), n in counts.items():
        share = n / months[month]
        prev = previous(month)
        prev_share = (counts.get((prev, key), 0) / months[prev]) if prev in months else None
        rows.append((month, key, n, share, prev_share,
                     None if prev_share is None else share - prev_share))
    assert_same_bag(cart.run_reason_share_month_over_month(spark, folder), rows)


def test_quarantine(spark, folder, messages):
    rows = []
    for m in messages:
        body = m["body"]
        try:
            body.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        fields, is_object = brute.parse_body(body)
        if len(body) == 0:
            problem = "empty"
        elif not valid:
            problem = "bad_utf8"
        elif not is_object:
            problem = "bad_json"
        elif fields.get("abandonment_reason") is None:
            problem = "missing_reason"
        else:
            continue
        rows.append((m["seq"], brute.utc(m["enqueued_time"]), problem, body.decode("utf-8", "replace")))
    assert_same_bag(cart.run_cart_message_quarantine(spark, folder), rows)


def test_survey_to_events_round_trip(spark, folder):
    survey = brute.read_rows(folder, "survey_responses")
    got = [r["value"] for r in cart.run_survey_to_events(spark, folder).collect()]
    keys = ["purchase_frequency", "browsing_frequency", "cart_completion", "abandonment_reason",
            "satisfaction"]
    src = ["purchase_frequency", "browsing_frequency", "cart_completion_frequency",
           "cart_abandonment_factors", "shopping_satisfaction"]
    want = Counter(json.dumps({k: r[s] for k, s in zip(keys, src)}, separators=(",", ":"),
                              ensure_ascii=False) for r in survey)
    assert Counter(got) == want
    for v in got[:50]:
        assert list(json.loads(v)) == keys


def test_usable_messages_are_the_complement_of_quarantine(spark, folder, messages, scratch):
    from shopsight.sources.tables import TableSource

    src = TableSource(spark, folder).cart_messages()
    usable = cart.split_quarantine(src, os.path.join(scratch, "quarantine"))
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert usable.count() + quarantined.count() == len(messages)
    assert usable.join(quarantined, "seq").count() == 0
