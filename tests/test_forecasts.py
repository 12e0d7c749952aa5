"""Shifts of hourly rates and forecasts of daily demand, against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from brute import read_rows
from compare import assert_same_bag, spark_rows
from shopsight.plans import demand_forecast, rate_shifts
from shopsight.plans.cart import cart_abandonment_normalized
from shopsight.plans.refresh import run_orders_upsert_merge
from shopsight.sources.tables import TableSource


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def cut(counts, start=0):
    """The rule of the periods, hour by hour."""
    n, mean = len(counts), sum(counts) / len(counts)
    drift, so_far = [], 0
    for t in range(1, n):
        so_far += counts[t - 1]
        drift.append(round(abs(so_far - t * mean), 6))
    if drift and max(drift) > 2 * math.sqrt(sum((c - mean) ** 2 for c in counts)) + 1e-6:
        t = drift.index(max(drift)) + 1
        return cut(counts[:t], start) + cut(counts[t:], start + t)
    return [(start, n, sum(counts))]


def periods(counts, threshold=2):
    hours = [i for i, c in enumerate(counts) if c]
    return rate_shifts.steady_periods(hours, [counts[i] for i in hours], len(counts), threshold)


def test_planted_shifts_are_found():
    assert periods([3] * 200) == [(0, 200, 600)]
    assert periods([0] * 5) == [(0, 5, 0)]
    assert periods([7]) == [(0, 1, 7)]
    assert periods([2] * 60 + [9] * 40 + [0] * 50) == [(0, 60, 120), (60, 40, 360), (100, 50, 0)]
    noisy = [(i * 7919) % 5 for i in range(150)] + [4 + (i * 7919) % 5 for i in range(150)]
    assert periods(noisy) == cut(noisy)
    assert [p[0] for p in periods(noisy)] == [0, 150]


def test_rate_shifts_of_the_messages(spark, folder):
    messages = TableSource(spark, folder).cart_messages()
    rows = spark_rows(rate_shifts.reason_rate_shifts(messages))
    totals = Counter()
    by_reason = defaultdict(list)
    for reason, start, end, count, rate in rows:
        totals[reason] += count
        by_reason[reason].append((start, end))
        assert rate == count / ((end - start) / dt.timedelta(hours=1))
    assert totals == dict(spark_rows(cart_abandonment_normalized(messages)))
    times = [m["enqueued_time"].replace(tzinfo=None) for m in read_rows(folder, "cart_messages")]
    whole = lambda t: t.replace(minute=0, second=0, microsecond=0)
    for spans in by_reason.values():
        spans.sort()
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert (spans[0][0], spans[-1][1]) == (whole(min(times)), whole(max(times)) + dt.timedelta(hours=1))


def forecast_rows(orders):
    demand = defaultdict(Counter)
    for o in orders:
        if o.product is not None and o.order_date is not None:
            demand[o.warehouse, o.product][o.order_date] += o.order_qty
    as_of = max(d for days in demand.values() for d in days)
    day = lambda n: as_of + dt.timedelta(days=n)

    def model(days, last):
        level, terms = 0.0, [0.0] * 7
        for n in range((min(days) - last).days, 1):
            d = last + dt.timedelta(days=n)
            error = days[d] - (level + terms[d.weekday()])
            level += 0.1 * error
            terms[d.weekday()] += 0.1 * error
        return lambda d: max(level + terms[d.weekday()], 0)

    for pair, days in demand.items():
        before, now = model(days, day(-14)), model(days, as_of)
        error = sum(abs(days[day(n)] - before(day(n))) for n in range(-13, 1)) / 14
        yield from ((*pair, day(n), now(day(n)), error) for n in range(1, 15))


def test_forecast_equals_a_plain_loop(spark, folder):
    orders = run_orders_upsert_merge(spark, folder)
    assert_same_bag(demand_forecast.demand_forecast(orders), forecast_rows(orders.collect()))


def test_forecast_without_orders(spark):
    none = spark.createDataFrame([], "warehouse string, product string, order_date date, order_qty int")
    assert demand_forecast.demand_forecast(none).collect() == []


def test_rate_shifts_without_messages(spark, folder):
    assert rate_shifts.reason_rate_shifts(TableSource(spark, folder).cart_messages().limit(0)).collect() == []
