"""Approximate quantiles per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float],
                     names: Sequence[str], count_name: str, accuracy: int = 10_000,
                     cast: str | None = None) -> DataFrame:
    """Per group, the exact value count and approximate quantiles.

    ``percentile_approx`` keeps a mergeable sketch per group, so it is a
    partial aggregate: a hot group costs one sketch per task.  With the
    default accuracy the rank error is at most count / 10,000, and every
    returned value is one of the group's values.
    """
    rows = df.where(F.col(value).isNotNull())
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"))
    cols = [F.col(k) for k in keys] + [F.col(count_name)]
    for i, name in enumerate(names):
        q = F.col("_q")[i]
        cols.append((q.cast(cast) if cast else q).alias(name))
    return agg.select(*cols)
