"""Daily demand per warehouse and product, forecast by exponential smoothing with weekday terms."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.plans.refresh import run_orders_upsert_merge

HORIZON = 14
RATE = 0.1


def smooth(days: pd.Series, demand: pd.Series, rate: float = RATE, horizon: int = HORIZON) -> pd.DataFrame:
    """Forecasts many series at once: the next ``horizon`` days, and the mean error on the last ones.

    A row is one series: its days, counted back from 0, the last day known, and the
    demand on each of them; all other days have none.  Day by day, a level and the
    term of the weekday each move by ``rate`` times the error of their sum.
    """
    rows = np.repeat(np.arange(len(days)), days.map(len))
    day = np.concatenate([np.empty(0, int), *days])
    order = np.argsort(day, kind="stable")
    rows, day, amount = rows[order], day[order], np.concatenate([np.empty(0), *demand])[order]
    level, weekday, missed = np.zeros(len(days)), np.zeros((7, len(days))), np.zeros(len(days))
    ahead = lambda first: [np.maximum(level + weekday[d % 7], 0) for d in range(first, first + horizon)]
    held_out = 1 - horizon
    for today in range(min(day.min(initial=0), held_out), 1):
        if today == held_out:
            expected = ahead(held_out)
        here = slice(*np.searchsorted(day, [today, today + 1]))
        actual = np.zeros(len(days))
        actual[rows[here]] = amount[here]
        if today >= held_out:
            missed += np.abs(actual - expected[today - held_out])
        change = rate * (actual - (level + weekday[today % 7]))
        level += change
        weekday[today % 7] += change
    return pd.DataFrame({"forecast": list(np.stack(ahead(1), axis=1)), "holdout_error": missed / horizon})


def demand_forecast(orders: DataFrame, rate: float = RATE, horizon: int = HORIZON) -> DataFrame:
    """Forecast demand of each warehouse and product on the days after the latest order.

    ``orders`` are curated; those without product or date are left out.
    ``holdout_error`` is the mean absolute error on the last ``horizon`` known days,
    forecast from the days before them.  A task smooths the series of many pairs side
    by side; a series has one entry per day with orders, however many these are.
    """
    daily = (orders.where("product is not null and order_date is not null").groupBy("warehouse", "product", "order_date")
             .agg(F.coalesce(F.sum("order_qty"), F.lit(0)).cast("double").alias("demand")))
    as_of = F.lit(orders.where("product is not null").agg(F.max("order_date")).first()[0]).cast("date")
    entry = F.struct(F.date_diff("order_date", as_of).alias("day"), "demand")
    series = daily.groupBy("warehouse", "product").agg(F.collect_list(entry).alias("series"))

    @F.pandas_udf("forecast array<double>, holdout_error double")
    def forecast(days: pd.Series, demand: pd.Series) -> pd.DataFrame:
        return smooth(days, demand, rate, horizon)

    return (series.select("warehouse", "product", forecast("series.day", "series.demand").alias("ahead"))
            .select("warehouse", "product", F.posexplode("ahead.forecast").alias("later", "forecast"), "ahead.holdout_error")
            .select("warehouse", "product", F.date_add(as_of, F.col("later") + 1).alias("day"), "forecast", "holdout_error"))


def run_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecasts from the orders with all later extracts merged in."""
    return demand_forecast(run_orders_upsert_merge(spark, source_dir))
