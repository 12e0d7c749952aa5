"""Survey cleaning, validation and survey-based reports against Python restatements."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

import brute
from compare import assert_same_bag
from shopsight.functions.scores import (ABANDONMENT_REASON_LABELS, BROWSING_FREQUENCY_LABELS,
                                        CART_COMPLETION_LABELS, PURCHASE_FREQUENCY_LABELS)
from shopsight.plans import recommendations, survey

LABELS = {
    "purchase_frequency": ("purchase_frequency", PURCHASE_FREQUENCY_LABELS),
    "browsing_frequency": ("browsing_frequency", BROWSING_FREQUENCY_LABELS),
    "cart_completion": ("cart_completion_frequency", CART_COMPLETION_LABELS),
    "abandonment_reason": ("cart_abandonment_factors", ABANDONMENT_REASON_LABELS),
}
LEVELS = ("No", "Sometimes", "Yes")
_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def rows(folder):
    return brute.read_rows(folder, "survey_responses")


def _ts(text):
    m = _TS.match(text or "")
    if not m:
        return None
    try:
        return dt.datetime(*(int(g) for g in m.groups()))
    except ValueError:
        return None


def _bounded(text):
    v = brute.to_int(text)
    return v if v is not None and 1 <= v <= 5 else None


def _score(text):
    label = brute.canonical(text, LEVELS)
    return None if label is None else LEVELS.index(label)


def clean_row(r):
    return (r["response_id"], _ts(r["submitted_at"]), brute.to_int(r["age"]),
            *(brute.canonical(r[src], labels) for src, labels in LABELS.values()),
            _score(r["personalized_recommendation_frequency"]), _score(r["recommendation_helpfulness"]),
            _bounded(r["shopping_satisfaction"]), _bounded(r["customer_reviews_importance"]),
            _bounded(r["rating_accuracy"]))


def test_survey_clean(spark, folder, rows):
    by_id = {}
    for r in rows:
        by_id.setdefault(r["response_id"], r)
    want = [clean_row(r) for r in by_id.values()]
    got = survey.run_survey_clean(spark, folder)
    assert list(got.columns) == list(survey.CLEAN_COLUMNS)
    assert_same_bag(got, want)


def test_validation_report(spark, folder, rows):
    checks = {"response_id": (lambda t: t, lambda v, t: False), "submitted_at": (lambda t: _ts(t), lambda v, t: False)}
    for _, (src, labels) in LABELS.items():
        checks[src] = (lambda t, labels=labels: brute.canonical(t, labels), lambda v, t: v != t)
    for src in ("personalized_recommendation_frequency", "recommendation_helpfulness"):
        checks[src] = (lambda t: brute.canonical(t, LEVELS), lambda v, t: v != t)
    checks["shopping_satisfaction"] = (_bounded, lambda v, t: str(v) != t)
    checks["customer_reviews_importance"] = (_bounded, lambda v, t: str(v) != t)
    checks["rating_accuracy"] = (_bounded, lambda v, t: str(v) != t)
    checks["age"] = (brute.to_int, lambda v, t: str(v) != t)
    want = []
    for col, (read, differs) in checks.items():
        nulls = sum(r[col] is None for r in rows)
        invalid = sum(r[col] is not None and read(r[col]) is None for r in rows)
        variants = sum(r[col] is not None and read(r[col]) is not None and differs(read(r[col]), r[col])
                       for r in rows)
        want.append((col, len(rows), nulls, invalid, variants, len(rows) - nulls - invalid))
    assert_same_bag(survey.run_survey_validation_report(spark, folder), want)


def test_abandonment_by_purchase_frequency(spark, folder, rows):
    by_id = {}
    for r in rows:
        by_id.setdefault(r["response_id"], r)
    pairs = Counter((brute.canonical(r["purchase_frequency"], PURCHASE_FREQUENCY_LABELS),
                     brute.canonical(r["cart_abandonment_factors"], ABANDONMENT_REASON_LABELS))
                    for r in by_id.values())
    totals = Counter()
    for (p, _), n in pairs.items():
        totals[p] += n
    want = [(p, a, n, n / totals[p]) for (p, a), n in pairs.items()]
    assert_same_bag(survey.run_abandonment_by_purchase_frequency(spark, folder), want)


def test_effectiveness_by_month(spark, folder, rows):
    groups = defaultdict(list)
    for r in rows:
        if r["personalized_recommendation_frequency"] is None or r["recommendation_helpfulness"] is None:
            continue
        ts = _ts(r["submitted_at"])
        f = LEVELS.index(r["personalized_recommendation_frequency"]) \
            if r["personalized_recommendation_frequency"] in LEVELS else None
        if ts is None or f is None:
            continue
        groups[(ts.date().replace(day=1), f)].append(r)
    want = []
    for (month, f), rs in groups.items():
        h = [LEVELS.index(r["recommendation_helpfulness"]) for r in rs
             if r["recommendation_helpfulness"] in LEVELS]
        s = [brute.to_double(r["shopping_satisfaction"]) for r in rs]
        s = [x for x in s if x is not None]
        want.append((month, f, len(rs), sum(h) / len(h) if h else None, sum(s) / len(s) if s else None))
    assert_same_bag(recommendations.run_recommendation_effectiveness_by_month(spark, folder), want)


def test_effectiveness_reads_one_scan(spark, sf001):
    from shopsight.sources.tables import TableSource

    plan = recommendations.recommendation_effectiveness(TableSource(spark, sf001).survey())
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
