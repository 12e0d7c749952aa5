"""Time buckets are UTC whatever the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import bag
from shopsight.plans import cart, inventory_reports, recommendations, survey

JOBS = {
    "abandonment_trend": cart.run_abandonment_trend,
    "abandonment_trend_event_time": cart.run_abandonment_trend_event_time,
    "late_arrival_report": cart.run_late_arrival_report,
    "distinct_senders_per_day_approx": cart.run_distinct_senders_per_day_approx,
    "reason_share_month_over_month": cart.run_reason_share_month_over_month,
    "recommendation_effectiveness_by_month": recommendations.run_recommendation_effectiveness_by_month,
    "survey_validation_report": survey.run_survey_validation_report,
    "inventory_current": inventory_reports.run_inventory_current,
}

def _instants(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return bag(tuple(r) for r in df.select(*cols).collect())

@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_in_another_session_zone(spark, sf0001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = _instants(JOBS[name](spark, sf0001))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = _instants(JOBS[name](spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
