import random
from decimal import ROUND_HALF_UP, Context, Decimal

from lodgemart.functions.numbers import (
    MONEY,
    money_per,
    money_times,
    parse_decimal,
    safe_decimal,
    safe_double,
    safe_ratio,
    strip_money,
)
from tests.support import assert_column_transform, evaluate

HIGH_PRECISION_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)


def round_to_nine_places(value):
    return (
        HIGH_PRECISION_CONTEXT.quantize(value, Decimal("1e-9"))
        if abs(value) < 10**29
        else None
    )


def test_safe_casts_use_shortest_double_representation(spark):
    rng = random.Random(0)
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-11, 31) for _ in range(1000)
    ]
    doubles = [
        0.1,
        5e-10,
        -5e-10,
        0.1234567895,
        2e23,
        1e16,
        9.9e28,
        1e29,
        *random_values,
    ]
    cases = {value: round_to_nine_places(Decimal(repr(value))) for value in doubles}
    null_cases = dict.fromkeys([float("nan"), float("inf"), float("-inf"), None])
    assert_column_transform(spark, safe_decimal, cases | null_cases, "double")
    double_cases = {
        value: None if amount is None else float(amount)
        for value, amount in cases.items()
    }
    assert_column_transform(spark, safe_double, double_cases | null_cases, "double")


def test_money_strings_are_parsed_strictly(spark):
    valid = {
        "IDR 220,000": "220000",
        "\t7 IDR ": "7",
        "2.2000E+05": "220000",
        "-.5": "-0.5",
        "+5.": "5",
        "0.0000000005": "0.000000001",
        "1e-99999999": "0",
    }
    invalid = [
        "Rp 65,000",
        "idr 5",
        "1 000",
        "NaN",
        "1e40",
        "1e99999999",
        "٣",
        "5d",
        "",
        None,
    ]
    cases = {text: Decimal(number) for text, number in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_column_transform(
        spark, lambda text: parse_decimal(strip_money(text, "IDR")), cases
    )


def test_products_and_quotients_keep_nine_decimal_places(spark):
    amounts = [
        Decimal(text)
        for text in ("0.000000001", "-33.333333335", "9999999999.9", "1e28")
    ]
    rows = [
        (amount, count)
        for amount in amounts
        for count in (2, -3, 0, 3_000_000_000, 2**62)
    ]
    schema = f"amount {MONEY}, count bigint"
    assert evaluate(spark, money_times, schema, rows) == [
        round_to_nine_places(HIGH_PRECISION_CONTEXT.multiply(amount, count))
        for amount, count in rows
    ]
    assert evaluate(spark, money_per, schema, rows) == [
        (
            round_to_nine_places(HIGH_PRECISION_CONTEXT.divide(amount, count))
            if count
            else None
        )
        for amount, count in rows
    ]


def test_safe_ratio_returns_null_for_zero_denominator(spark):
    rows = [(1, 4), (1, 0), (None, 2)]
    assert evaluate(spark, safe_ratio, "a bigint, b bigint", rows) == [0.25, None, None]
