"""Cleaning of money and percent text, and parsing of mixed-format report dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sellerscope.functions.cleaning import clean_double, clean_money, parse_report_date, week_start


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers_keep_only_plain_decimals(spark):
    values = ["$5.00", "12.34%", "0.1234", "$1,234.50", "<5%", "", "nan", "inf", "1e3", " 5", "-2.5", None, ".5"]
    got = _one_column(spark, values, clean_double)
    assert got == [5.0, 12.34, 0.1234, None, None, None, None, None, None, None, -2.5, None, 0.5]


def test_money_is_decimal_with_two_places(spark):
    got = _one_column(spark, ["$5.00", "$1,234.50", "$0.10", "NaN"], clean_money)
    assert got == [Decimal("5.00"), None, Decimal("0.10"), None]


def test_report_dates_in_every_export_format(spark):
    values = [
        "2025-03-04", "04/03/2025", "8/31/2025", "2025-01-05 13:45:00", "2025/1/5", " 2025-03-04 ",
        "2025-02-30", "n/a", "", None, "2024-02-29", "31/12/2024", "13/13/2025", "25-01-05",
    ]
    got = _one_column(spark, values, parse_report_date)
    assert got == [
        dt.date(2025, 3, 4), dt.date(2025, 3, 4), dt.date(2025, 8, 31), dt.date(2025, 1, 5), dt.date(2025, 1, 5),
        dt.date(2025, 3, 4), None, None, None, None, dt.date(2024, 2, 29), dt.date(2024, 12, 31), None, None,
    ]


def test_weeks_start_on_monday_across_new_year(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2024, 12, 29),), (dt.date(2024, 12, 30),)], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [dt.date(2024, 12, 30), dt.date(2024, 12, 23), dt.date(2024, 12, 30)]


def test_thousands_separator_is_optional(spark):
    got = _one_column(spark, ["$1,234.50", "1,2,3", "12%"], lambda c: clean_double(c, thousands=True))
    assert got == [1234.5, 123.0, 12.0]
    money = _one_column(spark, ["$1,234.50"], lambda c: clean_money(c, thousands=True))
    assert money == [Decimal("1234.50")]
