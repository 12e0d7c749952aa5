"""Operators on built rows: a hot key split over partitions, ties, top-n and shares."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from compare import assert_same_bag
from shopsight.operators import aggregates, latest, quantiles


def _history_rows(seed=3):
    rng = random.Random(seed)
    rows = []
    # one item holds most of the rows; a few small items; one item with a NULL order value
    for i in range(3000):
        rows.append(("hot", dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i), rng.randint(-5, 50)))
    for item in ("a", "b", "c"):
        for i in range(rng.randint(1, 6)):
            rows.append((item, dt.datetime(2025, 2, 1) + dt.timedelta(days=i), rng.randint(0, 9)))
    rows.append(("e", dt.datetime(1600, 1, 1), 1))
    rows.append(("e", dt.datetime(9999, 12, 31, 23, 59), None))
    rows.append(("d", None, 4))
    rows.append(("d", dt.datetime(2025, 3, 1), 7))
    rng.shuffle(rows)
    return rows


def test_previous_in_order_splits_a_hot_key(spark):
    rows = _history_rows()
    df = spark.createDataFrame(rows, "item string, t timestamp, stock int").repartition(5)
    got = latest.previous_in_order(df, "item", ["t"], "stock", "prev", latest.utc_day("t"))
    want = []
    by_item = {}
    for r in rows:
        by_item.setdefault(r[0], []).append(r)
    for item, rs in by_item.items():
        rs.sort(key=lambda r: (r[1] is not None, r[1] or dt.datetime.min))
        prev = None
        for r in rs:
            want.append((*r, prev))
            prev = r[2]
    assert_same_bag(got, want)


def test_latest_per_key_keeps_ties_and_drops_repeats(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [("x", t1, 1), ("x", t2, 2), ("x", t2, 3), ("x", t2, 3), ("y", None, 1), ("z", t1, 5)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v int")
    assert_same_bag(latest.latest_per_key(df, "k", "t"), [("x", t2, 2), ("x", t2, 3), ("z", t1, 5)])


def test_top_n_breaks_ties_by_text(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "r string, count long")
    out = aggregates.top_n(df, 3, [F.col("count").desc(), F.col("r").asc()]).orderBy("rank").collect()
    assert [(x["rank"], x["r"]) for x in out] == [(1, "c"), (2, "a"), (3, "b")]


def test_shares_and_most_common(spark):
    df = spark.createDataFrame([("g", "x"), ("g", "x"), ("g", "y"), ("h", None), ("h", "z"), ("h", "y")],
                               "g string, v string")
    counts = aggregates.count_by(df, ["g", "v"])
    shares = {(r["g"], r["v"]): r["share"] for r in aggregates.with_share(counts, "count", ["g"]).collect()}
    assert shares[("g", "x")] == 2 / 3 and shares[("h", None)] == 1 / 3
    total = {(r["g"], r["v"]): r["share"] for r in aggregates.with_share(counts, "count", []).collect()}
    assert total[("g", "x")] == 2 / 6
    top = {r["g"]: r["top"] for r in aggregates.most_common(df, ["g"], "v", "top").collect()}
    assert top == {"g": "x", "h": "y"}


def test_approx_quantiles_return_member_values(spark):
    rows = [("w", i) for i in range(1, 1001)] + [("v", 7)]
    df = spark.createDataFrame(rows, "w string, d int")
    out = {r["w"]: r for r in quantiles.approx_quantiles(df, ["w"], "d", [0.5, 0.9], ["p50", "p90"], "n").collect()}
    assert out["v"]["n"] == 1 and out["v"]["p50"] == 7
    assert abs(out["w"]["p50"] - 500) <= 10 and abs(out["w"]["p90"] - 900) <= 10
