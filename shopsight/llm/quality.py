"""Scores how good a text is, learned from good examples and unlabelled text alone.

Examples of bad text are rarely at hand, and those that are seldom cover all its
kinds.  Unlabelled text holds good and bad texts in some unknown proportion.  The
share of good ones, the class prior, is estimated first: among the texts that
models ranking only unseen ones put highest nearly all are good, so there the unlabelled texts'
share divided by the good examples' share comes closest to it.  The risk of
calling bad texts good is then that of the unlabelled texts less the part that
the good ones have in it.  It cannot be negative; where the training makes it so,
the model has begun to learn single texts by heart, and the term counts as zero.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.tables import read_table, some_of

#: Good examples, and unlabelled texts, that training reads, about; all if there are fewer.
TRAINING_TEXTS = 20_000
#: What is measured of each text, in this order.
MEASURES = ["capitals", "digits", "signs", "word_length", "repeated_words", "line_length", "sentence_length", "distinct"]
#: Each measure is cut at these shares of the good examples; each range between two cuts has a weight.
CUTS = [0.002, 0.01, *np.arange(1, 8) / 8, 0.99, 0.998]
STEPS, STEP_SIZE, DECAY = 400, 0.1, 1e-4
#: The prior is read off where at least this share of the good examples ranks higher.
LEAST_SHARE = 0.5
#: It is estimated so often, each time from a model trained with the last estimate, on all parts but the one it ranks.
PRIOR_ROUNDS, PARTS = 2, 4
LETTER, CAPITAL, DIGIT, SPACE, SIGN = range(5)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every Unicode character: letter or mark, capital, digit, white space or another sign."""
    kinds = {"Lu": CAPITAL, "Lt": CAPITAL, "L": LETTER, "M": LETTER, "N": DIGIT, "Z": SPACE}
    names = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    found = np.fromiter((kinds.get(name, kinds.get(name[0], SIGN)) for name in names), np.uint8, sys.maxunicode + 1)
    found[[9, 10, 11, 12, 13]] = SPACE
    return found


def measures(text: str | None) -> list[float]:
    """The text's MEASURES; a text without words has only zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(MEASURES)
    kinds = character_kinds()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    letters, capitals, digits, _, signs = np.bincount(kinds, minlength=5).tolist()
    filled = letters + capitals + digits + signs
    ends = text.count(".") + text.count("!") + text.count("?") + text.count("。")
    # the share of distinct words falls with a text's length, its logarithm's share far less
    distinct = np.log1p(len(set(words))) / np.log1p(len(words))
    return [capitals / max(letters + capitals, 1), digits / filled, signs / filled, filled / len(words),
            sum(map(eq, words, words[1:])) / len(words), len(words) / (1 + text.count("\n")),
            len(words) / (1 + ends), float(distinct)]


@dataclass
class Model:
    """A weight for each range of each measure; ``cuts`` holds the bounds between a measure's ranges."""

    cuts: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, measured: np.ndarray) -> np.ndarray:
        """The probability that each measured text is good."""
        total = self.weights[ranges(measured, self.cuts)].sum(1) + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def ranges(measured: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each text and measure, the number of the weight that its range has."""
    columns = [np.searchsorted(c, m, "left") + i * (cuts.shape[1] + 1) for i, (m, c) in enumerate(zip(measured.T, cuts))]
    return np.stack(columns, 1)


def least_risk(good: np.ndarray, unlabelled: np.ndarray, size: int, prior: float) -> np.ndarray:
    """The weights of least non-negative risk under logistic loss; rows hold the numbers of a text's weights."""
    def sums(rows: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        out = np.bincount(rows.ravel(), np.repeat(slopes, rows.shape[1]), size)
        out[-1] = slopes.sum()
        return out / len(rows)

    weights, speed, scale = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, STEPS + 1):
        at_good = weights[good].sum(1) + weights[-1]
        at_any = weights[unlabelled].sum(1) + weights[-1]
        chance_good, chance_any = 1 / (1 + np.exp(-at_good)), 1 / (1 + np.exp(-at_any))
        risk_of_bad = np.logaddexp(0, at_any).mean() - prior * np.logaddexp(0, at_good).mean()
        slope = prior * sums(good, chance_good - 1) + DECAY * weights
        if risk_of_bad > 0:
            slope += sums(unlabelled, chance_any) - prior * sums(good, chance_good)
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope ** 2
        weights = weights - STEP_SIZE * speed / (1 - 0.9 ** step) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    return weights


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from the scores of both by models that have not seen them."""
    good, unlabelled = np.sort(good), np.sort(unlabelled)
    above_good = 1 - np.searchsorted(good, good) / len(good)
    above_any = 1 - np.searchsorted(unlabelled, good) / len(unlabelled)
    spread = 1 / np.sqrt(len(good)) + 1 / np.sqrt(len(unlabelled))
    use = above_good >= LEAST_SHARE
    best = np.argmin((above_any[use] + spread) / above_good[use])
    return float(np.clip(above_any[use][best] / above_good[use][best], 0.01, 0.99))


def fit(good: np.ndarray, unlabelled: np.ndarray) -> Model:
    """A model from the measures of good examples and of unlabelled texts."""
    cuts = np.quantile(good, CUTS, axis=0).T
    size = cuts.size + len(cuts) + 1
    rows = ranges(good, cuts), ranges(unlabelled, cuts)
    prior = 0.5
    for _ in range(PRIOR_ROUNDS if min(len(good), len(unlabelled)) >= PARTS else 0):
        scores = np.zeros(len(good)), np.zeros(len(unlabelled))
        for i in range(PARTS):
            own = [np.arange(len(part)) % PARTS == i for part in rows]
            weights = least_risk(*(part[~mine] for part, mine in zip(rows, own)), size, prior)
            for score, part, mine in zip(scores, rows, own):
                score[mine] = weights[part[mine]].sum(1) + weights[-1]
        prior = class_prior(*scores)
    return Model(cuts, least_risk(*rows, size, prior), prior)


def train(good: DataFrame, unlabelled: DataFrame, most: int = TRAINING_TEXTS) -> Model | None:
    """A model trained on two tables with a column text; None if either is empty.

    About ``most`` texts of each are read, chosen by a hash of the text, so their
    measures, eight numbers a text, fit the driver at any size of the tables.
    """
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(text) for text in texts])

    samples = []
    for texts in (good, unlabelled):
        chosen = some_of(texts, "text", most).select(measured("text").alias("measures"))
        rows = np.array([r["measures"] for r in chosen.collect()])
        if not len(rows):
            return None
        samples.append(rows[np.lexsort(rows.T)])
    return fit(*samples)


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with score, the probability that the text is good.

    It depends on the text alone.  A NULL text counts as empty, and an empty one
    is scored like any other.  Without a model every score is 0.5.  An input
    column named score is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([measures(text) for text in texts]).reshape(-1, len(MEASURES))))

    # or else a later filter on the score would score every text a second time
    found = F.lit(0.5) if model is None else score.asNondeterministic()("text")
    return docs.withColumn("score", found)


def held_out() -> Column:
    """A fixed third of the documents, by doc_id, that training never reads."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the good ones among two thirds of the labelled."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = docs.where(~held_out())
    good = read_table(spark, folder, "labels").where((F.col("quality") == 1) & ~held_out()).select("doc_id")
    # so few ids that the documents need not be shuffled to meet them
    examples = known.join(F.broadcast(some_of(good, "doc_id", TRAINING_TEXTS)), "doc_id", "left_semi")
    return score_quality(docs, train(examples, known)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
