"""Segmentation: label indices, nearest-centre assignment and the k-means invariants."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from compare import assert_same_bag
from shopsight.operators import kmeans
from shopsight.plans import segmentation as sg

CENTRES = ((0.0, 0.0, 0.0), (2.0, 2.0, 2.0), (4.0, 4.0, 4.0))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _kept(folder):
    return [r for r in brute.read_rows(folder, "survey_responses")
            if all(r[c] is not None for c in sg.KEPT_COLUMNS)]


def _indices(rows):
    out = {}
    for c in sg.SEGMENT_COLUMNS:
        counts = Counter(r[c] for r in rows)
        order = sorted(counts, key=lambda label: (-counts[label], label.encode("utf-8")))
        out[c] = {label: float(i) for i, label in enumerate(order)}
    return out


def _triples(rows):
    idx = _indices(rows)
    return np.array([[idx[c][r[c]] for c in sg.SEGMENT_COLUMNS] for r in rows])


def test_assign_fixed_centres(spark, folder):
    rows = _kept(folder)
    x = _triples(rows)
    d = ((x[:, None, :] - np.array(CENTRES)[None]) ** 2).sum(-1)
    want = [(r["response_id"], *map(float, t), int(s)) for r, t, s in zip(rows, x, d.argmin(1))]
    assert_same_bag(sg.run_assign_segments_fixed_centres(spark, folder), want)


def test_profiles(spark, folder):
    rows = _kept(folder)
    x = _triples(rows)
    seg = ((x[:, None, :] - np.array(CENTRES)[None]) ** 2).sum(-1).argmin(1)
    groups = defaultdict(list)
    for r, s in zip(rows, seg):
        groups[int(s)].append(r)

    def top(rs, c):
        counts = Counter(r[c] for r in rs)
        return min(counts, key=lambda label: (-counts[label], label.encode("utf-8")))

    want = []
    for s, rs in groups.items():
        sat = [v for v in (brute.to_double(r["shopping_satisfaction"]) for r in rs) if v is not None]
        want.append((s, None, len(rs), top(rs, "purchase_frequency"), top(rs, "browsing_frequency"),
                     top(rs, "cart_completion_frequency"), sum(sat) / len(sat) if sat else None))
    assert_same_bag(sg.run_segment_profiles(spark, folder), want)
    named = sg.segment_profiles(spark.read.parquet(os.path.join(folder, "survey_responses.parquet")),
                                CENTRES, ["Frequent Shoppers", "Price-Sensitive Browsers", "Occasional"])
    assert {r["segment"]: r["segment_name"] for r in named.collect()}[0] == "Frequent Shoppers"


def _check_fit(x, centres, sizes, segments):
    centres = np.array(centres)
    d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    nearest = d.argmin(1)
    assert (nearest == segments).all()
    for j in range(len(centres)):
        members = x[segments == j]
        assert len(members) == sizes[j] > 0
        assert np.allclose(members.mean(0), centres[j])
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
    return float(d.min(1).sum())


def _best_cost(x, k, restarts=300):
    rng = np.random.default_rng(7)
    u, w = np.unique(x, axis=0, return_counts=True)
    best = np.inf
    for _ in range(restarts):
        c = u[rng.choice(len(u), k, replace=False)]
        for _ in range(100):
            a = ((u[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.array([np.average(u[a == j], axis=0, weights=w[a == j]) if (a == j).any() else c[j]
                            for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, float((((u[:, None, :] - c[None]) ** 2).sum(-1).min(1) * w).sum()))
    return best


def test_customer_segmentation_is_a_valid_near_optimal_clustering(spark, folder):
    rows = _kept(folder)
    x = _triples(rows)
    out = sg.run_customer_segmentation(spark, folder).collect()
    assert len(out) == len(rows)
    pts = np.array([[r["purchase_freq_index"], r["browsing_freq_index"], r["cart_completion_index"]]
                    for r in out])
    assert sorted(map(tuple, pts)) == sorted(map(tuple, x))
    assert all(r["feature"] == r["purchase_freq_index"] for r in out)
    segments = np.array([r["segment"] for r in out])
    k = len(set(segments))
    assert k == min(3, len({tuple(t) for t in x}))
    order = sorted({tuple(p) for p in pts})
    centres = [pts[segments == j].mean(0) for j in range(k)]
    sizes = [int((segments == j).sum()) for j in range(k)]
    cost = _check_fit(pts, centres, sizes, segments)
    assert cost <= 1.05 * _best_cost(x, 3)
    assert order


def test_centres_do_not_depend_on_partitioning(spark, folder):
    survey = spark.read.parquet(os.path.join(folder, "survey_responses.parquet"))
    a = sg.segment_centres(survey).collect()
    b = sg.segment_centres(survey.repartition(7)).collect()
    c = sg.segment_centres(survey.coalesce(1)).collect()
    assert a == b == c


def test_refinement_matches_lloyd(spark, folder):
    rows = _kept(folder)
    x = _triples(rows)
    c = np.array(CENTRES, dtype=float)
    prev = None
    rounds = 0
    while rounds < 20:
        a = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        c = np.array([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(len(c))])
        rounds += 1
        if prev is not None and (prev == a).all():
            break
        prev = a
    got = sorted(sg.run_segment_refinement_from_given_centres(spark, folder).collect())
    assert [r["rounds"] for r in got] == [rounds] * 3
    for j, r in enumerate(got):
        assert r["size"] == int((a == j).sum())
        assert np.allclose([r["purchase_freq_index"], r["browsing_freq_index"], r["cart_completion_index"]],
                           c[j])


def test_fewer_points_than_k(spark):
    points = spark.createDataFrame([(0.0, 0.0, 0.0, 5.0), (1.0, 1.0, 1.0, 2.0)],
                                   "a double, b double, c double, weight double")
    fit = kmeans.fit_best(points, ["a", "b", "c"], 3)
    assert fit.centres == [(0.0, 0.0, 0.0), (1.0, 1.0, 1.0)] and fit.sizes == [5, 2]


def test_trials_settle_with_every_segment_filled(spark, sf0001):
    survey = spark.read.parquet(os.path.join(sf0001, "survey_responses.parquet"))
    points = kmeans.weighted_points(sg.indexed_rows(survey), sg.INDEX_COLUMNS)
    rows = points.collect()
    x = np.repeat([[r[c] for c in sg.INDEX_COLUMNS] for r in rows], [int(r["weight"]) for r in rows], axis=0)
    for fit in kmeans.batched_kmeans(points, sg.INDEX_COLUMNS, [2, 3, 3, 8]):
        segments = ((x[:, None, :] - np.array(fit.centres)[None]) ** 2).sum(-1).argmin(1)
        assert np.isclose(_check_fit(x, fit.centres, fit.sizes, segments), fit.cost)


def test_cost_by_k_is_near_the_least(spark, folder):
    x = _triples(_kept(folder))
    points = len(np.unique(x, axis=0))
    got = {r["k"]: r for r in sg.run_segment_cost_by_k(spark, folder).collect()}
    assert sorted(got) == list(range(2, 9))
    for k, row in got.items():
        assert row["segments"] == min(k, points)
        assert row["cost"] <= 1.05 * (_best_cost(x, k) if k < points else 0.0) + 1e-9


def test_survey_without_complete_rows(spark, tmp_path, sf0001):
    survey = spark.read.parquet(os.path.join(sf0001, "survey_responses.parquet"))
    empty = survey.withColumn("shopping_satisfaction", F.lit(None).cast("string"))
    empty.write.parquet(str(tmp_path / "survey_responses.parquet"))
    assert sg.run_customer_segmentation(spark, str(tmp_path)).count() == 0
    assert sg.run_segment_centres(spark, str(tmp_path)).count() == 0
    kept = sg.run_segment_refinement_from_given_centres(spark, str(tmp_path)).collect()
    assert sorted(tuple(r[1:4]) for r in kept) == list(CENTRES) and {r["size"] for r in kept} == {0}


def test_label_dictionary_unseen_label_is_null(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), ("B",)], "x string")
    d = kmeans.label_dictionary(df, ["x"])
    assert [r["label"] for r in d.orderBy("label_index").collect()] == ["z", "B", "a", "b"]
    probe = spark.createDataFrame([("a",), ("q",)], "x string")
    out = kmeans.apply_dictionary(probe, d, {"x": "i"}).collect()
    assert [r["i"] for r in out] == [2.0, None]
