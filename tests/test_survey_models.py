"""Survey models against plain Python, on the test tables and on a few rows made up for the tests."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from brute import read_rows
from shopsight.plans import survey_models
from shopsight.plans.survey import survey_clean
from shopsight.sources.tables import SURVEY_SCHEMA, TableSource


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def clean(spark, folder):
    return survey_clean(TableSource(spark, folder).survey()).toPandas()


def one_per_response(folder):
    return {r["response_id"]: r for r in read_rows(folder, "survey_responses")}.values()


def test_satisfaction_drivers(spark, folder, clean):
    used = clean[["satisfaction", *survey_models.DRIVERS]].dropna().to_numpy(float)
    x, y = np.hstack([np.ones((len(used), 1)), used[:, 1:]]), used[:, 0]
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    errors = np.sqrt(np.sum((y - x @ want) ** 2) / (len(y) - 4) * np.diag(np.linalg.inv(x.T @ x)))
    got = survey_models.run_satisfaction_drivers(spark, folder).collect()
    assert [r.term for r in got] == ["intercept", *survey_models.DRIVERS] and {r.responses for r in got} == {len(used)}
    assert np.allclose([r.coefficient for r in got], want) and np.allclose([r.std_error for r in got], errors)


def survey_rows(spark, *answers):
    rows = [(i, *(a.get(c) for c in SURVEY_SCHEMA.names[1:])) for i, a in enumerate(answers)]
    return spark.createDataFrame(rows, SURVEY_SCHEMA)


def answer(frequency="Yes", helpfulness="No", accuracy="1", satisfaction="3", **others):
    return {"personalized_recommendation_frequency": frequency, "recommendation_helpfulness": helpfulness,
            "rating_accuracy": accuracy, "shopping_satisfaction": satisfaction, **others}


def test_drivers_need_a_unique_solution(spark):
    rows = [answer("No"), answer("Yes"), answer("Sometimes"), answer("No", "Yes", "2"), answer("Yes", "Yes", "2")]
    assert {r[1:] for r in survey_models.satisfaction_drivers(survey_rows(spark, *rows)).collect()} == {(None, None, 5)}
    four = [answer("No"), answer("Yes"), answer("No", "Yes"), answer("No", accuracy="2", satisfaction="5")]
    got = survey_models.satisfaction_drivers(survey_rows(spark, *four)).collect()
    assert [(r.coefficient, r.std_error) for r in got] == [(1, None), (0, None), (0, None), (2, None)]
    assert {r[1:] for r in survey_models.satisfaction_drivers(survey_rows(spark)).collect()} == {(None, None, 0)}


def test_risks_are_at_the_optimum(spark, folder, clean):
    got = {r.response_id: r.risk for r in survey_models.run_abandonment_risk_scores(spark, folder).collect()}
    used = clean.dropna(subset=[*survey_models.HABITS, *survey_models.SCORES])
    assert set(got) == set(used["response_id"])
    fitted = used.dropna(subset=["cart_completion"])
    x = np.array([[*(float(r[c] == label) for c, labels in survey_models.HABITS.items() for label in labels),
                   *(r[c] for c in survey_models.SCORES)] for _, r in fitted.iterrows()], float)
    y = fitted["cart_completion"].isin(["Rarely", "Never"]).to_numpy(float)
    risk = np.array([got[i] for i in fitted["response_id"]])
    # at the optimum the loss is flat: the weights follow from the risks' errors
    weights = x.T @ (y - risk) / len(y) / (2 * survey_models.PENALTY)
    z = np.log(risk / (1 - risk)) - x @ weights
    assert abs((risk - y).mean()) < 1e-8 and np.ptp(z) < 1e-5


def test_risks_without_two_outcomes(spark):
    habits = {"purchase_frequency": "daily ", "browsing_frequency": "Weekly"}
    rows = [answer(**habits, cart_completion_frequency="Never"), answer(**habits), answer()]
    risks = lambda *rows: [tuple(r) for r in survey_models.abandonment_risk_scores(survey_rows(spark, *rows)).orderBy("response_id").collect()]
    assert risks(*rows) == [(0, 1.0), (1, 1.0)]
    assert risks(rows[1]) == [(0, None)]


def test_basket_rules(spark, folder):
    baskets = [{c.strip() for c in (r["purchase_categories"] or "").split(";")} - {""} for r in one_per_response(folder)]
    baskets = [b for b in baskets if b]
    counts = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    total = len(baskets)
    want = {}
    for items, n in counts.items():
        for c in items if len(items) > 1 and 100 * n >= total else ():
            rest = tuple(x for x in items if x != c)
            want[rest, c] = (n, n / total, n / counts[rest], n / counts[rest] / (counts[c,] / total))
    got = survey_models.run_category_basket_rules(spark, folder).collect()
    assert len(got) == len(want)
    assert all(np.allclose(r[2:], want[tuple(r.antecedent), r.consequent]) for r in got)


def test_no_baskets(spark):
    assert survey_models.category_basket_rules(survey_rows(spark, answer(purchase_categories=" ; "))).count() == 0


def test_improvement_terms(spark, folder, clean):
    satisfaction, found, total = dict(zip(clean["response_id"], clean["satisfaction"])), defaultdict(list), 0
    for row in one_per_response(folder):
        if row["improvement_areas"] is None:
            continue
        total += 1
        words, gap, terms = [], "", set()
        for ch in unicodedata.normalize("NFKC", row["improvement_areas"]).casefold() + ".":
            if unicodedata.category(ch)[0] in "LMN":
                if gap or not words:
                    words.append("")
                words[-1] += ch
                gap = ""
                continue
            if words and not gap:
                terms.add(words[-1])
                if len(words) > 1:
                    terms.add(" ".join(words[-2:]))
            gap += ch
            if not ch.isspace():
                words = []
        for term in terms:
            found[term].append(satisfaction[row["response_id"]])
    got = survey_models.run_improvement_terms(spark, folder).collect()
    assert {r.term for r in got} == set(found)
    for r in got:
        known = [s for s in found[r.term] if s == s and s is not None]
        assert r.responses == len(found[r.term]) and abs(r.share - r.responses / total) < 1e-12
        assert r.avg_satisfaction == (pytest.approx(np.mean(known)) if known else None)
