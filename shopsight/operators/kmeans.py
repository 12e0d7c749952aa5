"""Label indexing and k-means over categorical answers.

Answers are encoded as popularity ranks (0 = most common label of a column,
ties by label in code-point order) and clustered with k-means on squared
Euclidean distance.  Because the features are ranks of a few labels, the data
holds few distinct points.  The fit therefore runs on the distinct points with
their row counts as weights: the objective is the same as over raw rows, the
fit never rescans the input, and the result cannot depend on how the input
happens to be partitioned.

* :func:`label_dictionary` - one row per (column, label) with its count and index.
* :func:`apply_dictionary`  - adds index columns to rows.
* :func:`assign_nearest`    - nearest of given centres, ties to the lower position.
* :func:`weighted_points`   - distinct points with weights, checkpointed once.
* :func:`refine`            - Lloyd rounds from given centres.
* :func:`batched_kmeans`    - many seeded k-means++ / Lloyd trials sharing each Spark job.
* :func:`fit_best`          - the trial with the least cost.

MLlib's k-means (k-means|| start) was tried first: on these rank features its
fits for k = 3 ended 20-27% above the least cost that many restarts find,
while a single k-means++ trial lands within 5% about half the time.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.sources.workspace import shared_root

Centre = tuple[float, ...]


def label_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, every distinct non-NULL label with its row count and index.

    ``label_index`` is the 0-based rank by count descending, then label
    ascending in code-point order, as a double.  The columns are unpivoted so
    one aggregation serves all of them; the ranking window then runs over the
    small per-label count table.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label"))
        for c in columns])).alias("_e")).select("_e.column_name", "_e.label")
    counts = (long.where(F.col("label").isNotNull())
                  .groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("label").asc())
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def apply_dictionary(df: DataFrame, dictionary: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds an index column per ``{input column: output column}``.

    Labels missing from the dictionary get NULL.
    """
    out = df
    for source, target in columns.items():
        d = (dictionary.where(F.col("column_name") == source)
                       .select(F.col("label").alias(f"_l_{target}"), F.col("label_index").alias(target)))
        out = out.join(d, out[source] == d[f"_l_{target}"], "left").drop(f"_l_{target}")
    return out


def squared_distance(features: Sequence[Column], centre: Centre) -> Column:
    return sum(((f - F.lit(float(c))) * (f - F.lit(float(c))) for f, c in zip(features, centre)),
               F.lit(0.0))


def assign_nearest(features: Sequence[Column], centres: Sequence[Centre]) -> Column:
    """0-based position of the nearest centre; ties go to the lower position.

    NULL when any feature is NULL or there are no centres.
    """
    if not centres:
        return F.lit(None).cast("int")
    dists = F.array(*[squared_distance(features, c) for c in centres])
    seg = (F.array_position(dists, F.array_min(dists)) - 1).cast("int")
    any_null = None
    for f in features:
        any_null = f.isNull() if any_null is None else (any_null | f.isNull())
    return F.when(~any_null, seg)


def weighted_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct feature points with their row counts in ``weight``.

    The result is checkpointed to the session's checkpoint folder, so each
    fitting round reads the small point table instead of the input.
    """
    shared_root(df.sparkSession)
    return df.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint(eager=True)


@dataclass
class Fit:
    centres: list[Centre]
    sizes: list[int]
    cost: float
    rounds: int


def refine(points: DataFrame, columns: Sequence[str], centres: Sequence[Centre],
           max_rounds: int = 20) -> Fit:
    """Lloyd rounds from ``centres``, one aggregation each.

    A round assigns every point to its nearest centre (ties to the lower
    position) and moves each centre to the weighted mean of its points; a
    centre without points stays.  Stops after a round that moved no point, or
    after ``max_rounds``.  ``sizes`` are the assignments of the last round and
    ``cost`` is measured against the centres that round started from.
    """
    features = [F.col(c) for c in columns]
    fit = Fit([tuple(map(float, c)) for c in centres], [0] * len(centres), 0.0, 0)
    previous = None
    while fit.rounds < max_rounds:
        current = fit.centres
        segment = assign_nearest(features, current)
        moved = F.lit(1) if previous is None else (assign_nearest(features, previous) != segment).cast("int")
        rows = points.groupBy(segment.alias("_s")).agg(
            F.sum("weight").alias("_w"), F.max(moved).alias("_moved"),
            F.sum(F.col("weight") * F.array_min(F.array(*[squared_distance(features, c) for c in current]))).alias("_cost"),
            *[F.sum(F.col("weight") * f).alias(f"_m{i}") for i, f in enumerate(features)]).collect()
        found = {r["_s"]: r for r in rows}
        fit = Fit([_mean(found[i], columns) if i in found else c for i, c in enumerate(current)],
                  [int(found[i]["_w"]) if i in found else 0 for i in range(len(current))],
                  math.fsum(r["_cost"] for r in rows), fit.rounds + 1)
        previous = current
        if not any(r["_moved"] for r in rows):
            break
    return fit


def _mean(row, columns: Sequence[str]) -> Centre:
    return tuple(row[f"_m{i}"] / row["_w"] for i in range(len(columns)))


def _farthest_point(points: DataFrame, columns: Sequence[str], centres: Sequence[Centre]) -> Centre:
    features = [F.col(c) for c in columns]
    nearest = F.array_min(F.array(*[squared_distance(features, c) for c in centres]))
    row = points.agg(F.max_by(F.struct(*features), F.struct(nearest, *[-f for f in features]))).first()[0]
    return tuple(float(x) for x in row)


def _distances(points: DataFrame, columns: Sequence[str], centres: Mapping[int, Sequence[Centre]]) -> DataFrame:
    """Every point once per trial ``_t``, with its distances ``_d`` to that trial's centres.

    The trials come from one constant, so the plan stays the same size however
    many there are, and the aggregation that follows works on the rows as they
    are made: no copies of the points are stored or exchanged.  These and the
    expressions below are SQL text, as composing them from columns in every round
    takes longer than the rounds themselves.
    """
    text = json.dumps([{"t": t, "centres": c} for t, c in centres.items()])
    rows = points.selectExpr(*columns, "weight", f"""inline(from_json(
        '{text}', 'array<struct<t: int, centres: array<array<double>>>>')) AS (_t, _centres)""")
    distance = " + ".join(f"({c} - c[{i}]) * ({c} - c[{i}])" for i, c in enumerate(columns))
    return rows.selectExpr("_t", *columns, "weight", f"transform(_centres, c -> {distance}) AS _d")


def batched_kmeans(points: DataFrame, columns: Sequence[str], ks: Sequence[int], seed: int = 1) -> list[Fit]:
    """Runs one k-means trial per entry of ``ks`` at the same time.

    Every trial is seeded with k-means++ (each next centre drawn with
    probability proportional to weight times squared distance, using
    hash-derived random numbers so the draw depends only on the points, the
    trial number and ``seed``) and then runs Lloyd rounds, its centres kept in
    ascending order, until they stop moving.  A centre that loses all its
    points restarts at the point farthest from the others.  Each change lowers
    the trial's cost, so the rounds end by themselves.  All trials share each
    Spark job.  ``points`` must hold at least ``max(ks)`` distinct points.
    """
    centres: dict[int, list[Centre]] = {t: [] for t in range(len(ks))}
    names = ", ".join(columns)
    score = "weight * coalesce(array_min(_d), 1D)"
    for place in range(max(ks)):
        growing = {t: c for t, c in centres.items() if place < ks[t]}
        # a number in (0, 1] for each point and trial
        chance = f"((pmod(xxhash64({names}, _t, {seed * 1000 + place}), {1 << 52}) + 1D) / {1 << 52}D)"
        picks = (_distances(points, columns, growing).where(f"{score} > 0").groupBy("_t")
                 .agg(F.expr(f"min_by(struct({names}), -ln({chance}) / ({score})) AS _c")))
        for row in picks.collect():
            centres[row["_t"]].append(tuple(float(x) for x in row["_c"]))
    moving = {t: sorted(c) for t, c in centres.items()}
    fits: dict[int, Fit] = {}
    rounds = 0
    while moving:
        rounds += 1
        rows = (_distances(points, columns, moving)
                .selectExpr("_t", *columns, "weight", "array_min(_d) AS _near", "array_position(_d, array_min(_d)) - 1 AS _s")
                .groupBy("_t", "_s").agg(*map(F.expr, [
                    "sum(weight) AS _w", "sum(weight * _near) AS _cost",
                    *(f"sum(weight * {c}) AS _m{i}" for i, c in enumerate(columns))]))
                .collect())
        segments = defaultdict(list)
        for row in sorted(rows, key=lambda r: r["_s"]):
            segments[row["_t"]].append(row)
        for t, before in list(moving.items()):
            after = [_mean(r, columns) for r in segments[t]]
            settled = len(after) == len(before) and all(
                math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(after, before) for x, y in zip(a, b))
            if settled:
                fits[t] = Fit(before, [int(r["_w"]) for r in segments[t]],
                              math.fsum(r["_cost"] for r in segments[t]), rounds)
                del moving[t]
                continue
            while len(after) < len(before):
                after.append(_farthest_point(points, columns, after))
            moving[t] = sorted(after)
    return [fits[t] for t in range(len(ks))]


def _own_centres(points: DataFrame, columns: Sequence[str]) -> Fit:
    rows = points.orderBy(*columns).collect()
    return Fit([tuple(float(r[c]) for c in columns) for r in rows], [int(r["weight"]) for r in rows], 0.0, 0)


def fit_best_many(points: DataFrame, columns: Sequence[str], ks: Sequence[int],
                  restarts: int = 32, seed: int = 1) -> dict[int, Fit]:
    """The best fit for each k in ``ks``, from ``restarts`` k-means++ trials per k.

    The trial with the least cost wins (ties to the earlier one).  Its centres
    are in ascending lexicographic order, each the mean of its points, every
    point with its nearest centre (ties to the lower number).  With at most k
    distinct points, each point is its own centre; without points there are no
    centres.
    """
    distinct = points.count()
    trials = [k for k in ks if k < distinct for _ in range(restarts)]
    fits = batched_kmeans(points, columns, trials, seed) if trials else []
    return {k: min((f for own, f in zip(trials, fits) if own == k), key=lambda f: f.cost)
            if k < distinct else _own_centres(points, columns) for k in ks}


def fit_best(points: DataFrame, columns: Sequence[str], k: int, restarts: int = 32,
             seed: int = 1) -> Fit:
    """The best of ``restarts`` k-means++ trials."""
    return fit_best_many(points, columns, [k], restarts, seed)[k]
