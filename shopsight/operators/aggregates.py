"""Reusable aggregation operators.

All of them aggregate first (Spark computes partial aggregates before the
shuffle, so a hot key costs one row per map task) and only then apply window
functions, whose partitions hold aggregated rows, never raw ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination; NULL is a key value of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_share(counts: DataFrame, count_col: str, within: Sequence[str], name: str = "share") -> DataFrame:
    """Adds ``count / sum(count)`` over the rows sharing ``within``.

    With an empty ``within`` the denominator is the grand total, one global
    aggregate evaluated as a scalar subquery of the same plan.
    """
    if within:
        w = Window.partitionBy(*within)
        return counts.withColumn(name, F.col(count_col) / F.sum(count_col).over(w))
    total = counts.select(F.sum(count_col).cast("double")).scalar()
    return counts.withColumn(name, F.col(count_col) / total)


def top_n(counts: DataFrame, n: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based gap-free rank.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    merge of at most ``n`` rows per partition, so it never sorts the input.
    """
    top = counts.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_common(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Per key, the most frequent non-NULL ``value``; ties go to the smaller text."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))).alias(name))
