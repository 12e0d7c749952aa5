"""Latest rows per key, and ordered neighbours within a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Rows carrying the greatest non-NULL ``time_col`` of their ``key``.

    Exact repeats appear once; distinct rows tied at the greatest time all
    appear; keys with no time are absent.

    The maximum per key is a partial aggregate (one row per key per task), and
    rows are matched to it on ``(key, time)`` rather than on ``key`` alone, so
    a key holding a large share of all rows is spread over many join
    partitions instead of landing in one task.
    """
    # only the few newest rows are searched for repeats
    return latest_rows(df, key, time_col).distinct()


def latest_rows(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Like :func:`latest_per_key`, with exact repeats kept."""
    rows = df.where(F.col(time_col).isNotNull())
    newest = rows.groupBy(key).agg(F.max(time_col).alias(time_col))
    return rows.join(newest, on=[key, time_col], how="left_semi")


def utc_day(time_col: str) -> Column:
    """A number that rises with the UTC day, whatever the session's time zone."""
    return F.floor(F.unix_micros(time_col) / F.lit(86_400_000_000))


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], value: str,
                      name: str, part: Column) -> DataFrame:
    """Adds the ``value`` of the row before each row within its ``key``.

    Rows are ordered by ``order`` (ascending, NULLs first); the first row of
    a key gets NULL.  ``key`` plus ``order`` should identify a row.

    ``part`` cuts a key's rows into consecutive parts, such as days, and must
    never fall as ``order`` rises.  A window by key alone would put all rows of
    a large key into one task; here a task gets one part.  The last value of
    each part goes in front of the key's next part, so the windows by key see
    one row per part.
    """
    rows = df.withColumn("_part", part)
    last = rows.groupBy(key, "_part").agg(F.max_by(F.struct(value), F.struct(*order)).alias("_last"))
    parts = Window.partitionBy(key).orderBy(F.col("_part").asc_nulls_first())
    carried = (last.select(key, F.lead("_part").over(parts).alias("_part"), F.col(f"_last.{value}").alias(value),
                           F.lead(F.lit(True)).over(parts).alias("_carried"))
               .where("_carried"))
    within = Window.partitionBy(key, "_part").orderBy(
        F.col("_carried").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in order])
    return (rows.unionByName(carried, allowMissingColumns=True)
            .withColumn(name, F.lag(value).over(within))
            .where("_carried is null").select(*df.columns, name))
