"""Column builders against plain-Python statements of the same rules, on edge values."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from innsight.functions import booking, numeric


def _one_column(spark, values, type_name, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_name}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_percent_hundredths_rounds_exact_halves_away_from_zero(spark):
    pairs = [(1, 8), (1, 3), (2, 3), (1, 200), (1, 16), (7, 7), (0, 5), (3, 0), (1, 400), (5, 160000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(numeric.percent_rounded("n", "d")).collect()]
    want = [None if d == 0 else math.floor(Fraction(100 * 100 * n, d) + Fraction(1, 2)) / 100 for n, d in pairs]
    assert got == want


@pytest.mark.parametrize("scheme,expected", [
    ("three_band", ["0-2 days", "0-2 days", "0-2 days", "3-7 days", "3-7 days", "8+ days", "8+ days", "8+ days",
                    "8+ days", "8+ days", "8+ days"]),
    ("four_band", ["0-2", "0-2", "0-2", "3-7", "3-7", "8-14", "8-14", "15+", "15+", "15+", "15+"]),
    ("five_band", ["0-2 days", "0-2 days", "0-2 days", "3-7 days", "3-7 days", "8-14 days", "8-14 days",
                   "15-30 days", "15-30 days", "31+ days", "31+ days"]),
    ("validated", ["Invalid", "0-3 days", "0-3 days", "0-3 days", "4-7 days", "8-14 days", "8-14 days",
                   "15-30 days", "15-30 days", "30+ days", "30+ days"]),
])
def test_lead_buckets_at_every_bound(spark, scheme, expected):
    leads = [-1, 0, 2, 3, 7, 8, 14, 15, 30, 31, None]
    assert _one_column(spark, leads, "int", lambda c: booking.lead_bucket(c, scheme)) == expected


def test_rating_buckets_are_right_closed(spark):
    values = ["0.00", "0.01", "2.00", "2.01", "4.00", "4.01", "5.00", "5.50", None]
    got = _one_column(spark, [None if v is None else Decimal(v) for v in values], "decimal(10,2)",
                      booking.rating_bucket)
    assert got == [None, "Low", "Low", "Medium", "Medium", "High", "High", None, None]


def test_cancellation_rules(spark):
    statuses = ["Cancelled", "Cancelled  ", "CANCELLED", "Canceled", "cancel pending", " Cancelled", "No Show", None]
    exact = _one_column(spark, statuses, "string", lambda c: booking.cancel_flag(c, booking.CANCEL_EXACT))
    word = _one_column(spark, statuses, "string", lambda c: booking.cancel_flag(c, booking.CANCEL_CONTAINS_CANCELLED))
    stem = _one_column(spark, statuses, "string", lambda c: booking.cancel_flag(c, booking.CANCEL_CONTAINS_CANCEL))
    assert exact == [True, True, False, False, False, False, False, False]
    assert word == [True, True, True, False, False, True, False, False]
    assert stem == [True, True, True, True, True, True, False, False]


def test_derived_day_type_uses_saturday_and_sunday(spark):
    days = [dt.date(2025, 3, 7) + dt.timedelta(days=i) for i in range(7)]  # Friday .. Thursday
    got = _one_column(spark, days, "date", booking.derived_day_type)
    want = ["Weekend" if d.weekday() >= 5 else "Weekday" for d in days]
    assert got == want


def test_floor_capped_uplift_is_exact(spark):
    df = spark.createDataFrame([(10, 20), (10, 10), (7, None), (None, 5), (29, 100)], "s int, c int")
    got = [r[0] for r in df.select(numeric.floor_capped("s", "1.10", "c")).collect()]
    want = [11, 10, 7, None, 31]  # floor(29 * 1.1) = 31 exactly, not 31.900000000000002 floored
    assert got == want
