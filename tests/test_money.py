"""Cent rounding on small hand-built lines, ties and NULLs included."""

from __future__ import annotations

from decimal import Decimal

from saleslake.functions.money import (
    exact_line_amount,
    half_even_line_total,
    line_total_cents,
    sum_amounts,
)

SCHEMA = "quantity bigint, unit_price double, discount double"


def test_half_up_ties_go_away_from_zero(spark):
    rows = [(1, 0.125, 0.0), (-1, 0.125, 0.0), (1, 2.675, 0.0), (3, 0.335, 0.0),
            (None, 1.0, 0.0), (1, None, 0.0), (1, 1.0, None), (0, 5.0, 0.25)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [r[0] for r in df.select(line_total_cents("quantity", "unit_price", "discount")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("2.68"), Decimal("1.01"),
                   None, None, None, Decimal("0.00")]


def test_exact_amount_uses_printed_decimals(spark):
    df = spark.createDataFrame([(3, 0.1, 0.0), (7, 19.99, 0.15)], SCHEMA)
    got = [r[0] for r in df.select(exact_line_amount("quantity", "unit_price", "discount")).collect()]
    assert got == [Decimal("0.3"), Decimal("118.9405")]


def test_half_even_follows_double_arithmetic(spark):
    df = spark.createDataFrame([(1, 0.125, 0.0), (1, 0.375, 0.0), (1, 2.675, 0.0), (None, 1.0, 0.0)],
                               SCHEMA)
    got = [r[0] for r in df.select(half_even_line_total("quantity", "unit_price", "discount")).collect()]
    expected = []
    for q, p, d in [(1, 0.125, 0.0), (1, 0.375, 0.0), (1, 2.675, 0.0)]:
        expected.append(round(q * p * (1 - d) * 100) / 100)
    assert got[:3] == expected
    assert got[3] is None


def test_sum_is_exact_and_null_when_empty(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "line_total double")
    assert df.agg(sum_amounts("line_total")).first()[0] == 0.3
    empty = spark.createDataFrame([(None,)], "line_total double")
    assert empty.agg(sum_amounts("line_total")).first()[0] is None
