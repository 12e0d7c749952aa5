"""Recommendation effectiveness from survey answers.

Answers to "how often do you get personalised recommendations" and "were
they helpful" are scored exactly (``No`` 0, ``Sometimes`` 1, ``Yes`` 2; any
other text scores NULL) and compared with shopping satisfaction.

Both means come from one aggregation over one scan: a separate aggregate per
measure followed by a join would read the survey twice and shuffle twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.parsing import strict_utc_timestamp, to_double
from shopsight.functions.scores import ordinal_score
from shopsight.functions.timeparts import utc_month
from shopsight.operators.aggregates import with_share
from shopsight.plans import sql_text as S
from shopsight.sources.serving import ParquetServingTable, ServingTable
from shopsight.sources.tables import TableSource
from shopsight.sources.workspace import run_folder

FREQUENCY = "personalized_recommendation_frequency"
HELPFULNESS = "recommendation_helpfulness"
SATISFACTION = "shopping_satisfaction"


def scored_answers(survey: DataFrame) -> DataFrame:
    """Rows answering both recommendation questions, with their scores.

    Adds ``freq_score``, ``helpfulness_score`` and ``satisfaction`` (a double;
    unreadable text is NULL).  Every row counts, repeats included.
    """
    kept = survey.where(F.col(FREQUENCY).isNotNull() & F.col(HELPFULNESS).isNotNull())
    return kept.withColumns({
        "freq_score": ordinal_score(FREQUENCY),
        "helpfulness_score": ordinal_score(HELPFULNESS),
        "satisfaction": to_double(SATISFACTION),
    })


def recommendation_effectiveness(survey: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mean helpfulness and mean satisfaction per recommendation-frequency score.

    Rows whose frequency does not score are left out.  A NULL helpfulness
    score is skipped by its mean but the row's satisfaction still counts.
    """
    scored = scored_answers(survey).where(F.col("freq_score").isNotNull())
    return scored.groupBy(*by, "freq_score").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.avg("helpfulness_score").alias("avg_helpfulness"),
        F.avg("satisfaction").alias("avg_satisfaction"))


def count_by_frequency(survey: DataFrame) -> DataFrame:
    """Respondents per frequency score; unscored answers form the NULL group."""
    return scored_answers(survey).groupBy("freq_score").agg(F.count(F.lit(1)).alias("count"))


def recommendation_crosstab(survey: DataFrame) -> DataFrame:
    """Respondents per (frequency score, helpfulness score) with the share within the frequency."""
    counts = scored_answers(survey).groupBy("freq_score", "helpfulness_score").agg(
        F.count(F.lit(1)).alias("count"))
    return with_share(counts, "count", ["freq_score"])


def helpfulness_satisfaction_correlation(survey: DataFrame) -> DataFrame:
    """Pearson correlation of helpfulness score and satisfaction, per frequency and overall.

    The overall row has ``freq_score`` NULL.  ``ROLLUP`` computes the
    per-score rows and the overall row in one aggregation.  The correlation is
    NULL with fewer than two pairs or when either side does not vary.
    """
    pairs = scored_answers(survey).where(
        F.col("freq_score").isNotNull() & F.col("helpfulness_score").isNotNull()
        & F.col("satisfaction").isNotNull())
    agg = pairs.rollup("freq_score").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr(F.col("helpfulness_score").cast("double"), "satisfaction").alias("_r"),
        F.stddev_pop(F.col("helpfulness_score").cast("double")).alias("_sh"),
        F.stddev_pop("satisfaction").alias("_ss"))
    corr = F.when((F.col("pairs") >= 2) & (F.col("_sh") > 0) & (F.col("_ss") > 0)
                  & ~F.isnan(F.col("_r")), F.col("_r"))
    return agg.select("freq_score", "pairs", corr.alias("correlation"))


def recommendation_effectiveness_by_month(survey: DataFrame) -> DataFrame:
    """Recommendation effectiveness per calendar month of submission."""
    dated = survey.withColumn("month", utc_month(strict_utc_timestamp("submitted_at")))
    return (recommendation_effectiveness(dated.where(F.col("month").isNotNull()), by=("month",))
            .select("month", "freq_score", "respondents", "avg_helpfulness", "avg_satisfaction"))


def publish_recommendation_effectiveness(survey: DataFrame, serving: ServingTable) -> DataFrame:
    """Replaces the recommendation serving table; returns the metrics."""
    metrics = recommendation_effectiveness(survey).select("freq_score", "avg_helpfulness",
                                                          "avg_satisfaction")
    serving.replace(metrics)
    return metrics


def run_recommendation_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Computes the metrics from a table folder, replaces the serving table and reads it back."""
    table = ParquetServingTable(os.path.join(run_folder(spark, "recommendation_effectiveness"),
                                             "serving", "recommendation_effectiveness"))
    publish_recommendation_effectiveness(TableSource(spark, source_dir).survey(), table)
    return table.read(spark)


def run_count_by_frequency(spark, source_dir):
    return count_by_frequency(TableSource(spark, source_dir).survey())


def run_recommendation_crosstab(spark, source_dir):
    return recommendation_crosstab(TableSource(spark, source_dir).survey())


def run_helpfulness_satisfaction_correlation(spark, source_dir):
    return helpfulness_satisfaction_correlation(TableSource(spark, source_dir).survey())


def run_recommendation_effectiveness_by_month(spark, source_dir):
    return recommendation_effectiveness_by_month(TableSource(spark, source_dir).survey())


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SCORED = f"""WITH s AS (
  SELECT {S.ordinal(FREQUENCY)} AS freq_score, {S.ordinal(HELPFULNESS)} AS helpfulness_score,
         {S.num(SATISFACTION)} AS satisfaction
  FROM survey_responses WHERE {FREQUENCY} IS NOT NULL AND {HELPFULNESS} IS NOT NULL)
"""

RECOMMENDATION_EFFECTIVENESS_SQL = _SCORED + """SELECT CAST(freq_score AS INTEGER) AS freq_score,
  avg(helpfulness_score) AS avg_helpfulness, avg(satisfaction) AS avg_satisfaction
FROM s WHERE freq_score IS NOT NULL GROUP BY freq_score"""

COUNT_BY_FREQUENCY_SQL = _SCORED + """SELECT CAST(freq_score AS INTEGER) AS freq_score, count(*) AS count
FROM s GROUP BY freq_score"""

RECOMMENDATION_CROSSTAB_SQL = _SCORED + """SELECT CAST(freq_score AS INTEGER) AS freq_score,
  CAST(helpfulness_score AS INTEGER) AS helpfulness_score, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY freq_score) AS share
FROM s GROUP BY freq_score, helpfulness_score"""

HELPFULNESS_SATISFACTION_CORRELATION_SQL = _SCORED + """, p AS (SELECT * FROM s
  WHERE freq_score IS NOT NULL AND helpfulness_score IS NOT NULL AND satisfaction IS NOT NULL)
SELECT CAST(freq_score AS INTEGER) AS freq_score, count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND stddev_pop(helpfulness_score) > 0 AND stddev_pop(satisfaction) > 0
       THEN corr(helpfulness_score, satisfaction) END AS correlation
FROM p GROUP BY ROLLUP (freq_score)"""

RECOMMENDATION_EFFECTIVENESS_BY_MONTH_SQL = f"""WITH s AS (
  SELECT CAST(date_trunc('month', timezone('UTC', {S.strict_time('submitted_at')})) AS DATE) AS month,
         {S.ordinal(FREQUENCY)} AS freq_score, {S.ordinal(HELPFULNESS)} AS helpfulness_score,
         {S.num(SATISFACTION)} AS satisfaction
  FROM survey_responses WHERE {FREQUENCY} IS NOT NULL AND {HELPFULNESS} IS NOT NULL)
SELECT month, CAST(freq_score AS INTEGER) AS freq_score, count(*) AS respondents,
  avg(helpfulness_score) AS avg_helpfulness, avg(satisfaction) AS avg_satisfaction
FROM s WHERE month IS NOT NULL AND freq_score IS NOT NULL GROUP BY month, freq_score"""
