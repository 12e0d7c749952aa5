"""Shopper segmentation from survey answers.

Rows with all seven used answers present are encoded as three popularity
ranks (purchase, browsing and cart-completion frequency) and clustered with
k-means.  See :mod:`shopsight.operators.kmeans` for why the fit runs on
weighted distinct points: it is exact, reproducible whatever the input's
partitioning, and never rescans the survey.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector, vector_to_array

from shopsight.functions.parsing import to_double
from shopsight.operators.kmeans import (Centre, apply_dictionary, assign_nearest, fit_best,
                                        fit_best_many, label_dictionary, refine, weighted_points)
from shopsight.plans import sql_text as S
from shopsight.sources.serving import ParquetServingTable, ServingTable
from shopsight.sources.tables import TableSource
from shopsight.sources.workspace import run_folder

# The answers a segmented row must have, in output order.
KEPT_COLUMNS = ("purchase_frequency", "browsing_frequency", "cart_completion_frequency",
                "cart_abandonment_factors", "customer_reviews_importance",
                "recommendation_helpfulness", "shopping_satisfaction")
# The three answers that become features, and their index columns.
SEGMENT_COLUMNS = ("purchase_frequency", "browsing_frequency", "cart_completion_frequency")
INDEX_COLUMNS = ("purchase_freq_index", "browsing_freq_index", "cart_completion_index")
K = 3
# Starting or fixed centres used when a caller gives none: low, middle and high ranks.
DEFAULT_CENTRES: tuple[Centre, ...] = ((0.0, 0.0, 0.0), (2.0, 2.0, 2.0), (4.0, 4.0, 4.0))


def complete_rows(survey: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Survey rows with all seven used answers present; repeats stay."""
    cond = None
    for c in KEPT_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return survey.where(cond).select(*carry, *KEPT_COLUMNS)


def fitted_dictionary(rows: DataFrame) -> DataFrame:
    """The label -> index dictionary of the three feature answers."""
    return label_dictionary(rows, SEGMENT_COLUMNS)


def category_index_labels(survey: DataFrame) -> DataFrame:
    """Per feature answer: each label, its count among complete rows and its index."""
    return fitted_dictionary(complete_rows(survey)).select("column_name", "label", "count",
                                                           "label_index")


def indexed_rows(survey: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Complete rows with the three index columns."""
    rows = complete_rows(survey, carry)
    return apply_dictionary(rows, fitted_dictionary(rows), dict(zip(SEGMENT_COLUMNS, INDEX_COLUMNS)))


def _features():
    return [F.col(c) for c in INDEX_COLUMNS]


def assign_segments(indexed: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Adds ``segment``: the nearest of ``centres``, ties to the lower position."""
    return indexed.withColumn("segment", assign_nearest(_features(), centres))


def fit_segments(indexed: DataFrame, k: int = K, restarts: int = 32):
    """Best k-means fit of the indexed rows; centres in ascending order."""
    points = weighted_points(indexed, INDEX_COLUMNS)
    return fit_best(points, INDEX_COLUMNS, k, restarts)


def segment_customers(survey: DataFrame, k: int = K) -> tuple[DataFrame, list[Centre]]:
    """Segments complete survey rows; returns the curated rows and the centres.

    The curated rows hold the seven answers, three indices, the ``features``
    vector and the ``prediction`` (segment number).
    """
    indexed = indexed_rows(survey)
    fit = fit_segments(indexed, k)
    scored = assign_segments(indexed, fit.centres)
    curated = scored.select(*KEPT_COLUMNS, *INDEX_COLUMNS,
                            array_to_vector(F.array(*_features())).alias("features"),
                            F.col("segment").alias("prediction"))
    return curated, fit.centres


def serving_segments(curated: DataFrame) -> DataFrame:
    """The serving form: the vector reduced to its first element, ``segment`` as int."""
    return curated.select(*KEPT_COLUMNS, *INDEX_COLUMNS,
                          vector_to_array("features")[0].alias("feature"),
                          F.col("prediction").cast("int").alias("segment"))


def publish_segments(survey: DataFrame, curated_path: str, serving: ServingTable,
                     k: int = K) -> DataFrame:
    """Writes curated segments (Parquet, with vectors), replaces the serving table."""
    curated, _ = segment_customers(survey, k)
    curated.write.mode("overwrite").parquet(curated_path)
    stored = survey.sparkSession.read.parquet(curated_path)
    serving.replace(serving_segments(stored))
    return stored


def run_customer_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_folder(spark, "customer_segmentation")
    serving = ParquetServingTable(os.path.join(root, "serving", "customer_segments"))
    publish_segments(TableSource(spark, source_dir).survey(),
                     os.path.join(root, "curated", "segments"), serving)
    return serving.read(spark)


def segment_centres(survey: DataFrame, k: int = K) -> DataFrame:
    """The fitted centres, numbered by ascending centre, with their sizes."""
    spark = survey.sparkSession
    fit = fit_segments(indexed_rows(survey), k)
    rows = [(i, *c, int(s)) for i, (c, s) in enumerate(zip(fit.centres, fit.sizes))]
    return spark.createDataFrame(rows, "segment int, purchase_freq_index double, "
                                       "browsing_freq_index double, cart_completion_index double, "
                                       "size bigint")


def segment_refinement(survey: DataFrame, centres: Sequence[Centre], max_rounds: int = 20) -> DataFrame:
    """Lloyd refinement from caller-given centres; one row per starting position."""
    spark = survey.sparkSession
    points = weighted_points(indexed_rows(survey), INDEX_COLUMNS)
    fit = refine(points, INDEX_COLUMNS, centres, max_rounds)
    rows = [(i, *c, int(s), fit.rounds) for i, (c, s) in enumerate(zip(fit.centres, fit.sizes))]
    return spark.createDataFrame(rows, "segment int, purchase_freq_index double, "
                                       "browsing_freq_index double, cart_completion_index double, "
                                       "size bigint, rounds int")


def segment_cost_by_k(survey: DataFrame, ks: Sequence[int] = range(2, 9)) -> DataFrame:
    """Within-segment squared distance of the best fit for each k, to choose k."""
    spark = survey.sparkSession
    points = weighted_points(indexed_rows(survey), INDEX_COLUMNS)
    fits = fit_best_many(points, INDEX_COLUMNS, list(ks))
    rows = [(int(k), len(fit.centres), float(fit.cost)) for k, fit in fits.items()]
    return spark.createDataFrame(rows, "k int, segments int, cost double")


def segment_profiles(survey: DataFrame, centres: Sequence[Centre],
                     names: Sequence[str] | None = None) -> DataFrame:
    """Per segment of the given centres: size, most common answers, mean satisfaction, name."""
    scored = assign_segments(indexed_rows(survey), centres)
    out = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.mode("purchase_frequency", True).alias("top_purchase_frequency"),
        F.mode("browsing_frequency", True).alias("top_browsing_frequency"),
        F.mode("cart_completion_frequency", True).alias("top_cart_completion"),
        F.avg(to_double("shopping_satisfaction")).alias("avg_satisfaction"))
    if names:
        pairs = [x for i, n in enumerate(names) for x in (F.lit(i), F.lit(n))]
        label = F.try_element_at(F.create_map(*pairs), F.col("segment"))
    else:
        label = F.lit(None).cast("string")
    return out.select("segment", label.alias("segment_name"), "respondents", "top_purchase_frequency",
                      "top_browsing_frequency", "top_cart_completion", "avg_satisfaction")


# ---------------------------------------------------------------- jobs

def run_category_index_labels(spark, source_dir):
    return category_index_labels(TableSource(spark, source_dir).survey())


def run_assign_segments_fixed_centres(spark, source_dir, centres=DEFAULT_CENTRES):
    indexed = indexed_rows(TableSource(spark, source_dir).survey(), carry=("response_id",))
    return assign_segments(indexed, centres).select("response_id", *INDEX_COLUMNS, "segment")


def run_segment_profiles(spark, source_dir, centres=DEFAULT_CENTRES, names=None):
    return segment_profiles(TableSource(spark, source_dir).survey(), centres, names)


def run_segment_centres(spark, source_dir):
    return segment_centres(TableSource(spark, source_dir).survey())


def run_segment_refinement_from_given_centres(spark, source_dir, centres=DEFAULT_CENTRES):
    return segment_refinement(TableSource(spark, source_dir).survey(), centres)


def run_segment_cost_by_k(spark, source_dir):
    return segment_cost_by_k(TableSource(spark, source_dir).survey())


# ---------------------------------------------------------------- reference SQL (DuckDB)

CATEGORY_INDEX_LABELS_SQL = """WITH kept AS (SELECT * FROM survey_responses WHERE """ + " AND ".join(
    f"{c} IS NOT NULL" for c in KEPT_COLUMNS) + """),
counts AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS label, count(*) AS count FROM kept GROUP BY {c}"
    for c in SEGMENT_COLUMNS) + """)
SELECT column_name, label, count,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, label) - 1 AS DOUBLE) AS label_index
FROM counts"""


def _assigned_sql(centres) -> str:
    """Complete rows with their three indices and nearest fixed centre (ties to the lower)."""
    joins = " ".join(
        f"JOIN dict d{i} ON d{i}.column_name = '{c}' AND d{i}.label = kept.{c}"
        for i, c in enumerate(SEGMENT_COLUMNS))
    idx = ", ".join(f"d{i}.label_index AS {name}" for i, name in enumerate(INDEX_COLUMNS))
    dists = [" + ".join(["0.0"] + [f"({f} - {float(x)!r}) * ({f} - {float(x)!r})"
                                   for f, x in zip(INDEX_COLUMNS, c)]) for c in centres]
    arms = []
    for j in range(len(centres)):
        later = " AND ".join([f"_d{j} <= _d{m}" for m in range(len(centres)) if m > j]
                             + [f"_d{j} < _d{m}" for m in range(j)]) or "true"
        arms.append(f"WHEN {later} THEN {j}")
    return f"""WITH dict AS ({CATEGORY_INDEX_LABELS_SQL}),
kept AS (SELECT * FROM survey_responses WHERE {" AND ".join(f"{c} IS NOT NULL" for c in KEPT_COLUMNS)}),
ix AS (SELECT kept.*, {idx} FROM kept {joins}),
dd AS (SELECT *, {", ".join(f"{d} AS _d{j}" for j, d in enumerate(dists))} FROM ix)
SELECT *, CAST(CASE {" ".join(arms)} END AS INTEGER) AS segment FROM dd"""


ASSIGN_SEGMENTS_FIXED_CENTRES_SQL = (
    f"SELECT response_id, {', '.join(INDEX_COLUMNS)}, segment FROM ({_assigned_sql(DEFAULT_CENTRES)})")


def _top_label_sql(col: str, name: str) -> str:
    return f"""(SELECT segment, {col} AS {name} FROM (
    SELECT segment, {col}, row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, {col}) AS r
    FROM a GROUP BY segment, {col}) WHERE r = 1)"""


SEGMENT_PROFILES_SQL = f"""WITH a AS ({_assigned_sql(DEFAULT_CENTRES)})
SELECT b.segment, CAST(NULL AS VARCHAR) AS segment_name, b.respondents, p.top_purchase_frequency,
  w.top_browsing_frequency, c.top_cart_completion, b.avg_satisfaction
FROM (SELECT segment, count(*) AS respondents, avg({S.num('shopping_satisfaction')}) AS avg_satisfaction
      FROM a GROUP BY segment) b
JOIN {_top_label_sql('purchase_frequency', 'top_purchase_frequency')} p USING (segment)
JOIN {_top_label_sql('browsing_frequency', 'top_browsing_frequency')} w USING (segment)
JOIN {_top_label_sql('cart_completion_frequency', 'top_cart_completion')} c USING (segment)"""
