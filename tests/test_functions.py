"""Column readers on hand-written odd values, under ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopsight.functions import events, parsing, scores


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _one(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_to_int(spark, ansi):
    values = ["8.0", "8.9", "-2.7", " 7 ", "1e2", "abc", "", "NaN", "2147483648", "2147483647.9",
              "-2147483648.5", "12,5", "7d", None, "\t3\t", "+4", ".5"]
    want = [8, 8, -2, 7, 100, None, None, None, None, 2147483647, -2147483648, None, None, None, 3, 4, 0]
    assert _one(spark, values, parsing.to_int) == want


def test_to_double(spark, ansi):
    values = ["1,234.50", "$88.10", "NaN", "-15.0", " 40 ", "n/a", "1e3", None]
    got = _one(spark, values, lambda c: parsing.to_double(c, allow_special=True))
    assert got[0] is None and got[1] is None and got[2] != got[2]
    assert got[3:] == [-15.0, 40.0, None, 1000.0, None]
    assert _one(spark, ["NaN", "inf", "4.0"], parsing.to_finite_double) == [None, None, 4.0]


def test_leading_date(spark, ansi):
    values = ["2031-05-06 07:08:09.123456", "2031-5-6", "2031-05-06T01:02:03", "06/05/2031",
              "2031-02-30", "", None, "2031-05-06x", " 2031-05-06"]
    d = dt.date(2031, 5, 6)
    assert _one(spark, values, parsing.leading_date) == [d, d, d, None, None, None, None, None, None]


def test_utc_timestamp_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([("2025-03-10 12:00:00.000123",), ("2025-3-1",), ("2025-02-30",)], "x string")
        got = [r[0] for r in df.select(F.unix_micros(parsing.utc_timestamp("x"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch = dt.datetime(1970, 1, 1)
    assert got[0] == int((dt.datetime(2025, 3, 10, 12) - epoch).total_seconds()) * 1_000_000 + 123
    assert got[1] == int((dt.datetime(2025, 3, 1) - epoch).total_seconds()) * 1_000_000
    assert got[2] is None


def test_iso_timestamps(spark):
    values = ["2025-01-01T01:37:02.869057Z", "2025-01-01T03:37:02+02:00", "2025-01-01 01:37:02", "junk", None]
    got = _one(spark, values, lambda c: F.unix_micros(parsing.iso_utc_timestamp(c)))
    base = int((dt.datetime(2025, 1, 1, 1, 37, 2) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    assert got == [base + 869057, base, base, None, None]


def test_trim_keeps_tabs_and_case(spark):
    got = _one(spark, ["  a b  ", "\ta\t", "   ", None], parsing.trim_spaces)
    assert got == ["a b", "\ta\t", "", None]
    assert _one(spark, [" gulf coast "], parsing.normalize_code) == ["GULF COAST"]


def test_scores_and_flags(spark):
    assert _one(spark, ["No", "Sometimes", "Yes", "yes", " Yes", "Unsure", None], scores.ordinal_score) == \
        [0, 1, 2, None, None, None, None]
    df = spark.createDataFrame([(5, 4, 4), (6, 3, 4), (0, 10, 10)], "d int, s int, l int")
    out = df.select(scores.delivery_status("d"), scores.reorder_flag("s", "l")).collect()
    assert [tuple(r) for r in out] == [("On-Time", "No"), ("Delayed", "Yes"), ("On-Time", "No")]
    labels = ("Several times a day", "Daily")
    assert _one(spark, ["several  times A DAY ", "daily", "Dailyy", None],
                lambda c: scores.canonical_label(c, labels)) == ["Several times a day", "Daily", None, None]


def test_payload_parsing(spark):
    # made-up message bodies covering the malformed kinds a broker delivers
    bodies = [b'{"abandonment_reason":"Other","satisfaction":3}', b'{"abandonment_reason":"x","satisfaction":NaN}',
              b'[{"abandonment_reason":"Other"}]', b'{"abandonment_reason":"cut', b"",
              b'{"Abandonment_Reason":"Other"}', b'{"abandonment_reason":null}',
              b'{"abandonment_reason":"5\xff\xfe"}']
    df = spark.createDataFrame([(b,) for b in bodies], "body binary")
    p = events.parse_payload(events.decode_body("body"))
    got = [tuple(r) for r in df.select(p.getField("abandonment_reason"), p.getField("satisfaction"),
                                       p.getField("parsed")).collect()]
    assert got == [("Other", "3", True), ("x", "NaN", True), (None, None, False), (None, None, False),
                   (None, None, False), (None, None, True), (None, None, True), ("5��", None, True)]


def test_encode_event_keeps_nulls_and_text(spark):
    df = spark.createDataFrame([("Weekly ", None, "Often", "Changed my mind", "4.0"),
                                ("Daily", "Günstiger \"x\"", None, None, None)], "a string, b string, c string, d string, e string")
    out = [r[0] for r in df.select(events.encode_event(*[F.col(c) for c in "abcde"])).collect()]
    assert out[0] == ('{"purchase_frequency":"Weekly ","browsing_frequency":null,"cart_completion":"Often",'
                      '"abandonment_reason":"Changed my mind","satisfaction":"4.0"}')
    assert '"browsing_frequency":"Günstiger \\"x\\""' in out[1]
