"""When the hourly rate of an abandonment reason shifted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.events import abandonment_reason
from shopsight.plans.cart import folded_reason_counts
from shopsight.sources.tables import TableSource

HOUR = 3_600_000_000  # microseconds


def steady_periods(hours, counts, length: int, threshold: float = 2) -> list[tuple[int, int, int]]:
    """Cuts a series of hourly counts where its rate shifts: (first hour, number of hours, messages).

    ``hours`` holds the ascending numbers, from 0 to ``length`` - 1, of the hours that
    have a count; all others count 0.  A period's drift after some of its hours is how
    far their sum is from what its mean rate gives.  If the greatest drift exceeds
    ``threshold`` times the root of the summed squared deviations, the period is cut
    there, at the first such place, and both parts are judged again.
    """
    hours, counts = np.asarray(hours, dtype=np.int64), np.asarray(counts, dtype=np.int64)
    sums = np.concatenate([[0], np.cumsum(counts)])
    squares = [0, *np.cumsum(counts.astype(object) ** 2)]
    periods, waiting = [], [(0, length)]
    while waiting:
        start, end = waiting.pop()
        a, b = np.searchsorted(hours, [start, end])
        n, total = end - start, int(sums[b] - sums[a])
        # hours without messages change the drift evenly, so it is greatest next to one with messages
        after = np.concatenate([hours[a:b], hours[a:b] + 1]) - start
        so_far = np.concatenate([sums[a:b], sums[a + 1:b + 1]]) - sums[a]
        drift = np.where((after > 0) & (after < n), np.abs(n * so_far - after * total), 0)  # n times the drift
        greatest = int(drift.max(initial=0))
        if greatest ** 2 > threshold ** 2 * n * (n * (squares[b] - squares[a]) - total ** 2):
            cut = start + int(after[drift == greatest].min())
            waiting += [(cut, end), (start, cut)]
        else:
            periods.append((start, n, total))
    return periods


def reason_rate_shifts(messages: DataFrame, threshold: float = 2) -> DataFrame:
    """Periods of steady hourly rate per folded reason: reason_key, period_start, period_end, messages, hourly_rate.

    Every reason's periods cover all UTC hours from the earliest message to the
    latest.  A reason's series holds one entry for each hour with messages, however
    many these are.
    """
    hour = F.floor(F.unix_micros("enqueued_time") / HOUR).cast("long")
    reasons = messages.select(hour.alias("hour"), abandonment_reason("body").alias("abandonment_reason"))
    series = (folded_reason_counts(reasons, ("hour",)).groupBy("reason_key")
              .agg(F.array_sort(F.collect_list(F.struct("hour", "count"))).alias("series")))
    first, last = messages.agg(F.min(hour), F.max(hour)).first()

    @F.udf("array<struct<start:bigint,hours:bigint,messages:bigint>>", useArrow=True)
    def periods(hours, counts):
        return steady_periods(np.asarray(hours) - first, counts, last - first + 1, threshold)

    start_of = lambda number: F.timestamp_micros((F.lit(first) + number) * HOUR)
    return (series.select("reason_key", F.inline(periods("series.hour", "series.count")))
            .select("reason_key", start_of(F.col("start")).alias("period_start"),
                    start_of(F.col("start") + F.col("hours")).alias("period_end"), "messages",
                    (F.col("messages") / F.col("hours")).alias("hourly_rate")))


def run_reason_rate_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reason_rate_shifts(TableSource(spark, source_dir).cart_messages())
