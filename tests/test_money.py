"""Test money arithmetic against Python's decimal module."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from saldo.functions.money import (
    MONEY,
    to_money_parts,
    convert_to_rubles,
    sum_money,
    multiply_by_count,
    to_money,
    sum_money_parts,
)
from saldo.operators.rows import create_local_df
from tests.support import assert_rows_equal

HIGH_PRECISION_CONTEXT = Context(prec=60, rounding=ROUND_HALF_UP)


def round_to_scale(value: Decimal) -> Decimal:
    return HIGH_PRECISION_CONTEXT.quantize(value, Decimal("1e-8"))


def double_to_decimal(value: float | None) -> Decimal | None:
    return (
        round_to_scale(Decimal(repr(value)))
        if value is not None and math.isfinite(value)
        else None
    )


def generate_doubles() -> list[float | None]:
    rng = Random(0)
    edge_cases = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        5e-9,
        -5e-9,
        4.9e-9,
        0.1 + 0.2,
        1.005,
    ]
    edge_cases += [
        9999999999999.99,
        10000000000000.01,
        999999999999999.9,
        *(2.0**n for n in range(-30, 49)),
    ]
    samples = [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 15) for _ in range(3000)]
    return edge_cases + samples + [round(value, rng.randint(0, 4)) for value in samples]


def test_to_money_uses_shortest_decimal_representation_of_double(spark):
    values = list(enumerate(generate_doubles()))
    df = create_local_df(spark, values, "n int, value double")
    assert_rows_equal(
        df.select("n", to_money("value")),
        [(n, double_to_decimal(v)) for n, v in values],
    )


def test_summing_integer_parts_preserves_precision(spark):
    values = [
        (n // 3, v if v is None or abs(v) < 3e14 else v / 4)
        for n, v in enumerate(generate_doubles())
    ]
    sums_df = (
        create_local_df(spark, values, "n int, value double")
        .withColumn("parts", to_money_parts("value"))
        .groupBy("n")
        .agg(sum_money_parts("parts"))
    )
    expected = dict.fromkeys(dict(values), 0)
    for n, value in values:
        expected[n] += double_to_decimal(value) or 0
    assert_rows_equal(sums_df, expected.items())


def test_conversion_is_exact_and_rounds_once(spark):
    rng = Random(0)

    def random_decimal(integer_digits: int) -> Decimal:
        return Decimal(
            rng.randrange(1 - 10 ** (integer_digits + 8), 10 ** (integer_digits + 8))
        ).scaleb(-8)

    rounding_cases = [
        ("0.00000001", "0.5"),
        ("-0.00000001", "0.5"),
        ("0.00000001", "1.49999999"),
        ("3", "1"),
    ]
    pairs = [(Decimal(amount), Decimal(rate)) for amount, rate in rounding_cases]
    pairs += [
        (random_decimal(15 - digits), random_decimal(digits))
        for digits in range(15)
        for _ in range(100)
    ]
    df = create_local_df(spark, pairs, f"amount {MONEY}, rate {MONEY}")
    expected = [
        (amount, rate, round_to_scale(HIGH_PRECISION_CONTEXT.multiply(amount, rate)))
        for amount, rate in pairs
    ]
    assert_rows_equal(df.select("*", convert_to_rubles("amount")), expected)


def test_multiply_by_count_preserves_scale(spark):
    df = create_local_df(
        spark, [(Decimal("1e-8"), 10**12 + 1)], f"amount {MONEY}, n bigint"
    )
    assert_rows_equal(
        df.select(multiply_by_count("amount", "n")), [(Decimal("10000.00000001"),)]
    )


def test_overflow_raises_arithmetic_exception(spark):
    near_max_amount = to_money(F.lit(9e14))
    for expr in (
        to_money(F.lit(1e15)),
        convert_to_rubles(near_max_amount, F.lit(2)),
        sum_money(near_max_amount),
    ):
        with pytest.raises(ArithmeticException):
            spark.range(2).select(expr).collect()
