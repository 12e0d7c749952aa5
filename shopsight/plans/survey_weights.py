"""Weights that make survey respondents stand for the shoppers seen in cart events."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.events import with_payload
from shopsight.functions.scores import canonical_label
from shopsight.plans.survey import LABEL_ANSWERS, survey_clean
from shopsight.sources.tables import TableSource

QUESTIONS = ("purchase_frequency", "browsing_frequency", "cart_completion")
Answers = tuple[str, ...]


def rake(responses: dict[Answers, int], shoppers: dict[Answers, int], rounds: int = 50) -> dict[Answers, float]:
    """A weight for each combination of answers, so that every label has its share among the shoppers.

    Question after question, the weights of a label's responses are scaled to the
    label's share.  Shoppers count whose answers some response gives to the same
    questions; without any, there are no weights.
    """
    given = [set(labels) for labels in zip(*responses)]
    counted = {a: n for a, n in shoppers.items() if given and all(x in labels for x, labels in zip(a, given))}
    if not counted:
        return {}
    scale = sum(responses.values()) / sum(counted.values())
    weights = dict.fromkeys(responses, 1.0)
    for _ in range(rounds):
        for question in range(len(given)):
            target, present = Counter(), Counter()
            for answers, n in counted.items():
                target[answers[question]] += n * scale
            for answers, n in responses.items():
                present[answers[question]] += n * weights[answers]
            for answers, weight in weights.items():
                if weight:
                    weights[answers] = weight * target[answers[question]] / present[answers[question]]
    return weights


def survey_population_weights(survey: DataFrame, messages: DataFrame) -> DataFrame:
    """response_id and weight of each response that answers all of :data:`QUESTIONS`.

    Only the counts of the form's answer combinations, 125 at most, come to the driver.
    """
    answered = " and ".join(f"{q} is not null" for q in QUESTIONS)
    responses = survey_clean(survey).where(answered).select("response_id", *QUESTIONS)
    shoppers = with_payload(messages).select(*(canonical_label(q, LABEL_ANSWERS[q][1]).alias(q) for q in QUESTIONS))
    combinations = lambda rows: {tuple(r[:-1]): r[-1] for r in rows.groupBy(*QUESTIONS).count().collect()}
    weights = rake(combinations(responses), combinations(shoppers.where(answered)))
    table = survey.sparkSession.createDataFrame([(*a, w) for a, w in weights.items()],
                                                ", ".join(f"{q} string" for q in QUESTIONS) + ", weight double")
    return responses.join(F.broadcast(table), list(QUESTIONS), "left").select("response_id", "weight")


def run_survey_population_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    source = TableSource(spark, source_dir)
    return survey_population_weights(source.survey(), source.cart_messages())
