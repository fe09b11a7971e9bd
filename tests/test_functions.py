"""Column functions on made-up values, under ANSI on and off."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from rxledger.functions import (
    days_between,
    first_int,
    full_name,
    luhn_npi_valid,
    money,
    service_month_end,
    token_count,
    whole_number,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def values(spark, col, items, typ="string"):
    return [r[0] for r in spark.createDataFrame([(x,) for x in items], f"x {typ}").select(col).collect()]


def test_first_int(spark, ansi):
    got = values(spark, first_int("x"), ["= 23.0", "23 yrs", "-12", "12+", "exp 12.5", "unknown", "99999999999", None, "007"])
    assert got == [23, 23, 12, 12, 12, None, None, None, 7]


def test_money_and_whole_numbers(spark, ansi):
    got = values(spark, money("x"), ["12.50", " 7 ", "$12.50", "1,204.00", "-3.1", None])
    assert got == [decimal.Decimal("12.50"), decimal.Decimal("7.00"), None, None, decimal.Decimal("-3.10"), None]
    assert values(spark, whole_number("x"), ["30", " 45", "4.5", "x", "-2"]) == [30, 45, None, None, -2]


def test_names_and_zip_counts(spark, ansi):
    df = spark.createDataFrame([("ANA", "ADAMS"), (None, "CLINIC"), (None, None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["ANA ADAMS", "CLINIC", ""]
    assert values(spark, token_count("x"), ["a b c", "", "a  b", "a ", None]) == [3, 1, 3, 2, None]


def test_npi_check_digit(spark, ansi):
    # 1234567893 is the usual worked example of the NPI check digit.
    got = values(spark, luhn_npi_valid("x"), ["1234567893", "1234567890", "123456789", "1234567893 ", "12345678a3", None])
    assert got == [True, False, False, False, False, False]


def test_month_end_and_lag(spark, ansi):
    got = values(spark, service_month_end("x"), ["2025-01", "2025-12"])
    utc = [t.replace(tzinfo=None) for t in got]
    assert utc == [dt.datetime(2025, 2, 1), dt.datetime(2026, 1, 1)]
    df = spark.createDataFrame([("2025-01",)], "m string").select(
        days_between(F.lit(dt.datetime(2025, 3, 3, 0, 0, 1)), service_month_end("m")).alias("d"),
        days_between(F.lit(dt.datetime(2025, 1, 31, 23, 0)), service_month_end("m")).alias("early"),
    )
    row = df.first()
    assert (row.d, row.early) == (30, -1)
