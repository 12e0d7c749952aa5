"""The shopper survey: cleaning, validation and answer distributions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.functions.parsing import strict_utc_timestamp, to_int
from shopsight.functions.scores import (ABANDONMENT_REASON_LABELS, BROWSING_FREQUENCY_LABELS,
                                        CART_COMPLETION_LABELS, ORDINAL_LEVELS,
                                        PURCHASE_FREQUENCY_LABELS, canonical_label)
from shopsight.plans import sql_text as S
from shopsight.sources.files import write_parquet
from shopsight.sources.tables import TableSource
from shopsight.sources.workspace import run_folder

# Clean column <- (survey column, form labels), for the answers kept as labels.
LABEL_ANSWERS = {
    "purchase_frequency": ("purchase_frequency", PURCHASE_FREQUENCY_LABELS),
    "browsing_frequency": ("browsing_frequency", BROWSING_FREQUENCY_LABELS),
    "cart_completion": ("cart_completion_frequency", CART_COMPLETION_LABELS),
    "abandonment_reason": ("cart_abandonment_factors", ABANDONMENT_REASON_LABELS),
}
# Clean column <- survey column, for the No/Sometimes/Yes answers scored 0-2.
SCORED_ANSWERS = {
    "recommendation_frequency": "personalized_recommendation_frequency",
    "helpfulness": "recommendation_helpfulness",
}
# Clean column <- (survey column, inclusive range or None), for numeric answers.
NUMBER_ANSWERS = {
    "satisfaction": ("shopping_satisfaction", (1, 5)),
    "reviews_importance": ("customer_reviews_importance", (1, 5)),
    "rating_accuracy": ("rating_accuracy", (1, 5)),
    "age": ("age", None),
}
CATEGORICAL_QUESTIONS = ("gender", "purchase_frequency", "browsing_frequency",
                         "cart_completion_frequency", "personalized_recommendation_frequency",
                         "product_search_method", "add_to_cart_browsing", "cart_abandonment_factors",
                         "recommendation_helpfulness")
CLEAN_COLUMNS = ("response_id", "submitted_at", "age", "purchase_frequency", "browsing_frequency",
                 "cart_completion", "abandonment_reason", "recommendation_frequency", "helpfulness",
                 "satisfaction", "reviews_importance", "rating_accuracy")


def _number(source: str, bounds) -> F.Column:
    v = to_int(source)
    if bounds is not None:
        v = F.when(v.between(*bounds), v)
    return v


def _score(source: str) -> F.Column:
    label = canonical_label(source, ORDINAL_LEVELS)
    expr = None
    for i, level in enumerate(ORDINAL_LEVELS):
        expr = F.when(label == level, i) if expr is None else expr.when(label == level, i)
    return expr.cast("int")


def clean_columns() -> dict[str, F.Column]:
    """Clean column name -> expression over the raw survey row."""
    cols = {"response_id": F.col("response_id"),
            "submitted_at": strict_utc_timestamp("submitted_at")}
    cols["age"] = _number(*NUMBER_ANSWERS["age"])
    for name, (source, labels) in LABEL_ANSWERS.items():
        cols[name] = canonical_label(source, labels)
    for name, source in SCORED_ANSWERS.items():
        cols[name] = _score(source)
    for name in ("satisfaction", "reviews_importance", "rating_accuracy"):
        cols[name] = _number(*NUMBER_ANSWERS[name])
    return cols


def distinct_responses(survey: DataFrame) -> DataFrame:
    """One row per response id.

    Rows sharing a response id are copies of one submission, so any one of
    them stands for all.  The de-duplication is an aggregation with a partial
    step, so a submission repeated many times collapses inside each task
    before anything is shuffled.
    """
    return survey.dropDuplicates(["response_id"])


def survey_clean(survey: DataFrame) -> DataFrame:
    """Typed, canonical, de-duplicated survey answers."""
    cols = clean_columns()
    return distinct_responses(survey).select(*[cols[c].alias(c) for c in CLEAN_COLUMNS])


def run_survey_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the cleaned survey as curated Parquet and returns it."""
    path = os.path.join(run_folder(spark, "survey_clean"), "curated", "survey")
    write_parquet(survey_clean(TableSource(spark, source_dir).survey()), path)
    return spark.read.parquet(path)


def survey_validation_report(survey: DataFrame) -> DataFrame:
    """Per source column: missing, off-list and variant-spelling answer counts.

    ``invalid`` counts present answers the cleaning turns into NULL;
    ``variants`` counts kept answers whose raw text differs from the clean
    form (the form's label, or the plain digits of the number).  One
    aggregation over the raw rows computes every column's counts.
    """
    cols = clean_columns()
    checks = []  # (source column, clean value, text form of the clean value)
    checks.append(("response_id", F.col("response_id"), F.col("response_id")))
    # a readable time has only one spelling
    checks.append(("submitted_at", cols["submitted_at"], F.col("submitted_at")))
    for name, (source, labels) in LABEL_ANSWERS.items():
        checks.append((source, cols[name], cols[name]))
    for name, source in SCORED_ANSWERS.items():
        checks.append((source, cols[name], canonical_label(source, ORDINAL_LEVELS)))
    for name, (source, _) in NUMBER_ANSWERS.items():
        checks.append((source, cols[name], cols[name].cast("string")))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for source, clean, text in checks:
        raw = F.col(source)
        aggs += [F.count_if(raw.isNull()).alias(f"{source}__nulls"),
                 F.count_if(raw.isNotNull() & clean.isNull()).alias(f"{source}__invalid"),
                 F.count_if(clean.isNotNull() & (raw != text)).alias(f"{source}__variants")]
    wide = survey.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("column_name"), F.col("_rows").alias("rows"),
                 F.col(f"{s}__nulls").alias("nulls"), F.col(f"{s}__invalid").alias("invalid"),
                 F.col(f"{s}__variants").alias("variants"),
                 (F.col("_rows") - F.col(f"{s}__nulls") - F.col(f"{s}__invalid")).alias("valid"))
        for s, _, _ in checks]))
    return wide.select(rows.alias("_r")).select("_r.*")


def answer_distribution(survey: DataFrame, questions=CATEGORICAL_QUESTIONS) -> DataFrame:
    """Rows per raw answer of each categorical question, with the share of all rows.

    The questions are unpivoted into (question, answer) pairs and counted in
    one aggregation; the share divides by the question's total, which is the
    number of rows since every row answers (or skips) every question.
    """
    pairs = survey.select(F.explode(F.array(*[
        F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in questions]))
        .alias("_p")).select("_p.question", "_p.answer")
    counts = pairs.groupBy("question", "answer").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("question")))


def abandonment_by_purchase_frequency(survey: DataFrame) -> DataFrame:
    """Distinct respondents per (clean purchase frequency, clean abandonment reason)."""
    clean = survey_clean(survey)
    counts = clean.groupBy("purchase_frequency", "abandonment_reason").agg(
        F.count(F.lit(1)).alias("respondents"))
    w = Window.partitionBy("purchase_frequency")
    return counts.withColumn("share", F.col("respondents") / F.sum("respondents").over(w))


def run_survey_validation_report(spark, source_dir):
    return survey_validation_report(TableSource(spark, source_dir).survey())


def run_answer_distribution(spark, source_dir):
    return answer_distribution(TableSource(spark, source_dir).survey())


def run_abandonment_by_purchase_frequency(spark, source_dir):
    return abandonment_by_purchase_frequency(TableSource(spark, source_dir).survey())


# ---------------------------------------------------------------- reference SQL (DuckDB)

ANSWER_DISTRIBUTION_SQL = """SELECT question, answer, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY question) AS share
FROM (""" + "\n  UNION ALL ".join(
    f"SELECT '{q}' AS question, {q} AS answer FROM survey_responses" for q in CATEGORICAL_QUESTIONS) + """)
GROUP BY question, answer"""


def _score_sql(source: str) -> str:
    label = S.canonical(source, ORDINAL_LEVELS)
    return f"(CASE {label} WHEN 'No' THEN 0 WHEN 'Sometimes' THEN 1 WHEN 'Yes' THEN 2 END)"


def _clean_sql() -> str:
    cols = ["response_id", f"{S.strict_time('submitted_at')} AS submitted_at",
            f"{S.bounded_int('age')} AS age"]
    cols += [f"{S.canonical(src, labels)} AS {name}" for name, (src, labels) in LABEL_ANSWERS.items()]
    cols += [f"{_score_sql(src)} AS {name}" for name, src in SCORED_ANSWERS.items()]
    for name in ("satisfaction", "reviews_importance", "rating_accuracy"):
        src, (low, high) = NUMBER_ANSWERS[name]
        cols.append(f"{S.bounded_int(src, low, high)} AS {name}")
    # rows sharing a response id are copies, so distinct clean rows are one per id
    return "SELECT DISTINCT " + ",\n  ".join(cols) + "\nFROM survey_responses"


SURVEY_CLEAN_SQL = _clean_sql()

ABANDONMENT_BY_PURCHASE_FREQUENCY_SQL = f"""SELECT purchase_frequency, abandonment_reason,
  count(*) AS respondents, count(*) / sum(count(*)) OVER (PARTITION BY purchase_frequency) AS share
FROM ({SURVEY_CLEAN_SQL}) GROUP BY purchase_frequency, abandonment_reason"""


def _validation_sql() -> str:
    checks = [("response_id", "response_id", "response_id"),
              ("submitted_at", S.strict_time("submitted_at"), "NULL")]
    for _, (src, labels) in LABEL_ANSWERS.items():
        clean = S.canonical(src, labels)
        checks.append((src, clean, clean))
    for _, src in SCORED_ANSWERS.items():
        checks.append((src, _score_sql(src), S.canonical(src, ORDINAL_LEVELS)))
    for _, (src, bounds) in NUMBER_ANSWERS.items():
        clean = S.bounded_int(src, *bounds) if bounds else S.bounded_int(src)
        checks.append((src, clean, f"CAST({clean} AS VARCHAR)"))
    parts = []
    for src, clean, text in checks:
        variants = ("0" if text == "NULL"
                    else f"count(*) FILTER (WHERE {clean} IS NOT NULL AND {src} <> {text})")
        parts.append(f"""SELECT '{src}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {src} IS NULL) AS nulls,
  count(*) FILTER (WHERE {src} IS NOT NULL AND {clean} IS NULL) AS invalid,
  CAST({variants} AS BIGINT) AS variants,
  count(*) - count(*) FILTER (WHERE {src} IS NULL)
           - count(*) FILTER (WHERE {src} IS NOT NULL AND {clean} IS NULL) AS valid
FROM survey_responses""")
    return "\nUNION ALL\n".join(parts)


SURVEY_VALIDATION_REPORT_SQL = _validation_sql()
