"""Exact rounding, durations without time-zone shifts, and month bounds."""

import datetime as dt
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import days_since, fractional_days, month_bounds, month_label, weekday_name, whole_days
from orderlens.functions.numbers import rounded_ratio

CASES = [(625, 100), (-625, 100), (1, 3), (2, 3), (5, 2), (7, 2), (10**25 + 5, 10), (123456789, 7), (0, 9), (1, 16)]


@pytest.mark.parametrize("half_even", [False, True])
def test_rounded_ratio_matches_decimal(spark, half_even):
    df = spark.createDataFrame([(Decimal(a), b) for a, b in CASES], "a decimal(38,0), b bigint")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", 1, half_even=half_even)).collect()]
    mode = ROUND_HALF_EVEN if half_even else ROUND_HALF_UP
    want = [(Decimal(a) / Decimal(b)).quantize(Decimal("0.1"), rounding=mode) for a, b in CASES]
    assert got == want


def test_rounded_ratio_of_money_and_zero_denominator(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("10.00"), 0)], "a decimal(18,2), b bigint")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", 2, numerator_scale=2)).collect()]
    assert got == [Decimal("0.03"), None]


def test_half_cases_differ_by_mode(spark):
    # A cohort of 16 with one returning customer: 6.25 percent.
    df = spark.createDataFrame([(100, 16)], "a bigint, b bigint")
    up, even = df.select(rounded_ratio("a", "b", 1), rounded_ratio("a", "b", 1, half_even=True)).first()
    assert (up, even) == (Decimal("6.3"), Decimal("6.2"))


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kolkata"])
def test_durations_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [
                (dt.datetime(2017, 10, 15, 0, 30), dt.datetime(2017, 10, 16, 0, 30)),
                (dt.datetime(2017, 12, 31, 23, 0), dt.datetime(2018, 1, 2, 11, 0)),
                (dt.datetime(2018, 4, 1, 23, 59, 59), dt.datetime(2018, 4, 1, 17, 59, 59)),
            ],
            "a timestamp_ntz, b timestamp_ntz",
        )
        got = df.select(whole_days("a", "b"), fractional_days("a", "b"), month_label("a"), weekday_name("a")).collect()
        assert [tuple(r) for r in got] == [
            (1, 1.0, "2017-10", "Sunday"),
            (1, 1.5, "2017-12", "Sunday"),
            (-1, -0.25, "2018-04", "Sunday"),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_month_bounds_cover_whole_months(spark):
    lower, upper = month_bounds("2018-01", "2018-12")
    got = spark.range(1).select(lower.cast("string"), upper.cast("string")).first()
    assert tuple(got) == ("2018-01-01 00:00:00", "2019-01-01 00:00:00")
    with pytest.raises(ValueError):
        month_bounds("2018-13", None)


def test_null_inputs_stay_null(spark):
    df = spark.createDataFrame([(None, dt.datetime(2018, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert tuple(df.select(whole_days("a", "b"), month_label("a"), F.lit(1)).first()) == (None, None, 1)


def test_rounded_ratio_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = st.lists(
        st.tuples(st.integers(-10**30, 10**30), st.integers(1, 10**12), st.integers(0, 4), st.booleans()),
        min_size=1,
        max_size=40,
    )

    @settings(max_examples=5, deadline=None)
    @given(pairs)
    def check(cases):
        df = spark.createDataFrame([(Decimal(a), b, d) for a, b, d, _ in cases], "a decimal(38,0), b bigint, d int")
        for digits in (0, 2):
            for half_even in (False, True):
                got = [r[0] for r in df.select(rounded_ratio("a", "b", digits, half_even=half_even)).collect()]
                mode = ROUND_HALF_EVEN if half_even else ROUND_HALF_UP
                want = [
                    (Decimal(a) / Decimal(b)).quantize(Decimal(1).scaleb(-digits), rounding=mode)
                    for a, b, _, _ in cases
                ]
                assert got == want

    from decimal import localcontext

    with localcontext() as ctx:
        ctx.prec = 80
        check()


def test_days_since_a_given_time_and_since_now(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-01-01 12:00:00' AS t")
    fixed, now = df.select(days_since("t", "2024-01-03 00:00:00"), days_since("t")).first()
    assert fixed == 1.5 and now > 365
