"""What the survey tells about shoppers: risks, drivers of satisfaction, baskets and wishes.

Answers come from short lists of labels, so each model is fitted on one row per
combination of answers with its number of responses, however many responses
there are.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import regex
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.scores import BROWSING_FREQUENCY_LABELS, PURCHASE_FREQUENCY_LABELS
from shopsight.plans.survey import clean_columns, distinct_responses, survey_clean
from shopsight.sources.tables import TableSource

DRIVERS = ("recommendation_frequency", "helpfulness", "rating_accuracy")
HABITS = {"purchase_frequency": PURCHASE_FREQUENCY_LABELS, "browsing_frequency": BROWSING_FREQUENCY_LABELS}
SCORES = ("recommendation_frequency", "helpfulness", "satisfaction")
#: Weight of the squared weights in the risk model's loss.
PENALTY = 0.005


# ---------------------------------------------------------------- satisfaction drivers

def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]] | None:
    """The exact solution of ``matrix`` x = ``right``, NULL if there is no single one."""
    rows = [[*map(Fraction, a), *map(Fraction, b)] for a, b in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next((r for r in rows[i:] if r[i]), None)
        if pivot is None:
            return None
        rows.remove(pivot)
        rows.insert(i, [x / pivot[i] for x in pivot])
        rows = [r if r is rows[i] else [x - r[i] * y for x, y in zip(r, rows[i])] for r in rows]
    return [r[len(rows):] for r in rows]


def satisfaction_drivers(survey: DataFrame) -> DataFrame:
    """Least-squares fit of satisfaction on three scores: term, coefficient, std_error, responses.

    One aggregation gives all sums of products.  They are whole numbers, so the
    fit is exact and a solution that is not unique is recognised for certain; its
    coefficients are NULL.
    """
    used = survey_clean(survey).dropna(subset=["satisfaction", *DRIVERS])
    names = ["one", *DRIVERS, "satisfaction"]
    used = used.withColumn("one", F.lit(1)).select(*(F.col(n).cast("long") for n in names))
    sums = used.agg(*(F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0)) for a in names for b in names)).first()
    products = [list(sums[i:i + len(names)]) for i in range(0, len(sums), len(names))]
    size, responses = len(names) - 1, products[0][0]
    matrix, target = [row[:size] for row in products[:size]], [row[size] for row in products[:size]]
    unit = [[int(i == j) for j in range(size)] for i in range(size)]
    solved = solve(matrix, [[y, *row] for y, row in zip(target, unit)])
    rows = []
    for i, term in enumerate(["intercept", *DRIVERS]):
        coefficient = error = None
        if solved:
            coefficient = float(solved[i][0])
            rest = products[size][size] - sum(s[0] * y for s, y in zip(solved, target))
            error = math.sqrt(rest / (responses - size) * solved[i][i + 1]) if responses > size else None
        rows.append((term, coefficient, error, responses))
    return survey.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double, responses bigint")


# ---------------------------------------------------------------- abandonment risk

def least_loss(inputs: np.ndarray, positive: np.ndarray, total: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Weights, the intercept first, of the logistic regression with the least penalised mean loss, by Newton's method.

    Row i of ``inputs`` stands for ``total[i]`` responses, ``positive[i]`` of them with outcome 1.
    """
    inputs = np.hstack([np.ones((len(inputs), 1)), inputs])
    ridge = np.full(inputs.shape[1], 2 * penalty)
    ridge[0] = 0

    def loss(weights: np.ndarray) -> float:
        z = inputs @ weights
        return (total @ np.logaddexp(0, z) - positive @ z) / total.sum() + ridge @ weights ** 2 / 2

    weights = np.zeros(inputs.shape[1])
    while True:
        chance = 1 / (1 + np.exp(-(inputs @ weights)))
        slope = inputs.T @ (total * chance - positive) / total.sum() + ridge * weights
        curve = (inputs.T * (total * chance * (1 - chance))) @ inputs / total.sum() + np.diag(ridge)
        step, size = np.linalg.solve(curve, slope), 1.0
        while loss(weights - size * step) > loss(weights) and size > 1e-9:
            size /= 2
        weights = weights - size * step
        if np.abs(size * step).max() < 1e-10 or size <= 1e-9:
            return weights


def abandonment_risk_scores(survey: DataFrame) -> DataFrame:
    """Each respondent's risk of rarely or never completing a cart, from two habits and three scores.

    The model is fitted on the responses that have the outcome; all with the five
    answers are scored, so equal answers get equal risks.  If all outcomes are the
    same, that is everyone's risk; without any, the risk is NULL.
    """
    answers = survey_clean(survey).dropna(subset=[*HABITS, *SCORES])
    inputs = [(F.col(c) == label).cast("double") for c, labels in HABITS.items() for label in labels]
    inputs += [F.col(c).cast("double") for c in SCORES]
    # at most one row for each combination of the form's labels
    known = answers.where("cart_completion is not null").groupBy(*HABITS, *SCORES).agg(
        F.count("*").alias("total"), F.count_if(F.col("cart_completion").isin("Rarely", "Never")).alias("positive"))
    rows = known.select(F.array(*inputs).alias("inputs"), "positive", "total").orderBy("inputs").collect()
    positive, total = (np.array([r[c] for r in rows], float) for c in ("positive", "total"))
    if not rows:
        risk = F.lit(None).cast("double")
    elif positive.sum() in (0, total.sum()):
        risk = F.lit(float(positive.sum() > 0))
    else:
        first, *weights = least_loss(np.array([r["inputs"] for r in rows]), positive, total).tolist()
        risk = 1 / (1 + F.exp(-sum((w * x for w, x in zip(weights, inputs)), F.lit(first))))
    return answers.select("response_id", risk.alias("risk"))


# ---------------------------------------------------------------- baskets

def category_basket_rules(survey: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Association rules between product categories, from every set that enough shoppers buy together.

    Each set of two or more categories gives a rule for each of its members; no
    set is left out for its size or a rule for its confidence.
    """
    pieces = F.transform(F.split("purchase_categories", ";"), lambda c: F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    baskets = (distinct_responses(survey).select(F.array_distinct(F.filter(pieces, lambda c: c != "")).alias("items"))
               .where(F.size("items") > 0))
    total = baskets.count()
    # half a basket below the least count, as the product of share and total may be rounded up
    least = max(math.ceil(Decimal(str(min_support)) * total), 1)
    found = FPGrowth(minSupport=min((least - 0.5) / max(total, 1), 1.0)).fit(baskets).freqItemsets
    sets = found.select(F.sort_array("items").alias("items"), F.col("freq").alias("baskets"))
    rules = (sets.where(F.size("items") > 1).withColumn("consequent", F.explode("items"))
             .withColumn("antecedent", F.filter("items", lambda c: c != F.col("consequent"))))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("with_consequent"))
    before = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("with_antecedent"))
    confidence = F.col("baskets") / F.col("with_antecedent")
    return (rules.join(before, "antecedent").join(single, "consequent")
            .select("antecedent", "consequent", "baskets", (F.col("baskets") / total).alias("support"),
                    confidence.alias("confidence"), (confidence / (F.col("with_consequent") / total)).alias("lift")))


# ---------------------------------------------------------------- improvement terms

def _terms(text: Column) -> Column:
    """The distinct words and word pairs of free text."""
    def terms(texts: pd.Series) -> pd.Series:
        word, out = regex.compile(r"[\p{L}\p{M}\p{N}]+"), []
        for text in texts.str.normalize("NFKC").str.casefold():
            found = list(word.finditer(text))
            pairs = [f"{a[0]} {b[0]}" for a, b in zip(found, found[1:]) if text[a.end():b.start()].isspace()]
            out.append(sorted({*(w[0] for w in found), *pairs}))
        return pd.Series(out, dtype=object)

    return F.pandas_udf(terms, "array<string>")(text)


def improvement_terms(survey: DataFrame) -> DataFrame:
    """Words and word pairs of the wishes for improvement: how many responses use each, and how satisfied these are.

    A word is a run of letters, marks and numbers of any script, without regard to
    case; a pair has only white space between its words.
    """
    wishes = (distinct_responses(survey).where("improvement_areas is not null")
              .select("improvement_areas", clean_columns()["satisfaction"].alias("satisfaction")))
    total = wishes.count()
    return (wishes.select(F.explode(_terms(F.col("improvement_areas"))).alias("term"), "satisfaction")
            .groupBy("term").agg(F.count("*").alias("responses"), (F.count("*") / max(total, 1)).alias("share"),
                                 F.avg("satisfaction").alias("avg_satisfaction")))


# ---------------------------------------------------------------- jobs

def run_satisfaction_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return satisfaction_drivers(TableSource(spark, source_dir).survey())


def run_abandonment_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return abandonment_risk_scores(TableSource(spark, source_dir).survey())


def run_category_basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_basket_rules(TableSource(spark, source_dir).survey())


def run_improvement_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return improvement_terms(TableSource(spark, source_dir).survey())
