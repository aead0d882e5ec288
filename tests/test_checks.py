from collections import Counter

import pytest

from lodgemart.quality.checks import (
    find_failing_values,
    not_null,
    relationship,
    run_checks,
    unique,
)
from lodgemart.quality.suite import DATA_TESTS
from tests.support import assert_same_rows, md5, measure_shuffle_bytes, table

CHECKS = [
    unique("orders", "id"),
    not_null("orders", "id"),
    relationship("orders", "shop", "shops", "code"),
    not_null("orders", "shop"),
    unique("shops", "name"),
    unique("returns", "id"),
]


@pytest.fixture
def read(spark):
    orders = [(1, "a"), (1, "a"), (1, "A"), (2, "A"), (None, ""), (None, None)]
    models = {
        "orders": table(spark, "id int, shop string", orders),
        "shops": table(
            spark, "code string, name string", [("a", None), ("a", None), (None, "x")]
        ),
        "returns": table(spark, "id int", []),
    }
    return lambda model, *columns: models[model].select(*columns)


def test_run_checks_counts_failures_for_each_check_type(spark, read):
    assert run_checks(spark, CHECKS, read) == [
        ("orders", "id", "unique", 1, False, 6),
        ("orders", "id", "not_null", 2, False, 6),
        ("orders", "shop", "relationships", 3, False, 6),
        ("orders", "shop", "not_null", 1, False, 6),
        ("shops", "name", "unique", 0, True, 3),
        ("returns", "id", "unique", 0, True, 0),
    ]


def test_column_supports_multiple_relationship_checks(spark, read):
    checks = [
        relationship("orders", "shop", "shops", column) for column in ("code", "name")
    ]
    assert [result.failures for result in run_checks(spark, checks, read)] == [3, 5]


def test_failing_values_include_row_counts(spark, read):
    assert_same_rows(
        find_failing_values(spark, CHECKS, read).collect(),
        [
            ("orders", "id", "unique", "1", 3),
            ("orders", "id", "not_null", None, 2),
            ("orders", "shop", "relationships", "A", 2),
            ("orders", "shop", "relationships", "", 1),
            ("orders", "shop", "not_null", None, 1),
        ],
    )


def test_unique_check_shuffles_md5_keys_at_half_their_string_size(spark):
    def get_shuffle_bytes(key_expr):
        df = spark.range(1000).selectExpr(f"{key_expr} AS key")
        return measure_shuffle_bytes(
            find_failing_values(spark, [unique("t", "key")], lambda *_: df)
        )

    assert (
        get_shuffle_bytes("md5(string(id))")
        <= get_shuffle_bytes("lpad(id, 32, 'x')") - 16 * 1000
    )


def test_checks_distinguish_md5_keys_from_similar_strings(spark):
    key = "0" + md5("a")[1:]
    values = [key, key, key.upper(), key[1:], f"{key}\n", "", None, None]
    df = table(spark, "key string", [(value,) for value in values])
    failures_df = find_failing_values(
        spark, [unique("t", "key"), not_null("t", "key")], lambda *_: df
    )
    expected = [("t", "key", "unique", key, 2), ("t", "key", "not_null", None, 2)]
    assert_same_rows(failures_df.collect(), expected)


def test_suite_has_expected_check_counts():
    counts_by_type = Counter(check.test for check in set(DATA_TESTS))
    assert counts_by_type == {"unique": 11, "not_null": 24, "relationships": 12}
