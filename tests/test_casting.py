"""Readings of raw text: every odd value gives a typed value or NULL, never an error."""

from decimal import Decimal

from salesflow.functions.casting import normalize_gender, parse_sale_time, safe_decimal, safe_int


def test_int_reading(spark):
    vals = ["7", " 7 ", "2.0", "n/a", "-1", None, "", "99999999999", "+3", "dos"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(safe_int("s")).collect()]
    assert got == [7, 7, None, None, -1, None, None, None, 3, None]


def test_decimal_reading(spark):
    vals = ["1.005", " 3.5 ", "$5", "1e3", "NaN", "-199.0", "1,990.00", "99999999999.99", ".5", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(safe_decimal("s", 12, 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("3.50"), None, None, None, Decimal("-199.00"), None, None, Decimal("0.50"), None]


def test_sale_time_needs_two_spaces(spark):
    vals = ["Mar 5 2026  3:07PM", "Mar 5 2026 3:07PM", "Mar  5 2026  3:07PM", "2026-03-05 15:07:00", "n/a", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_sale_time("s")).collect()]
    assert got[0] is not None and got[0].hour == 15 and got[0].minute == 7
    assert got[1:] == [None] * 5


def test_gender_codes(spark):
    vals = ["F", "female", "M", "Male", "x", None, " F", "FEMALE"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(normalize_gender("s")).collect()] == ["F", "F", "M", "M", "U", "U", "U", "F"]
