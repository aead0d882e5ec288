from datetime import date

from lodgemart.functions.codes import parse_bool
from lodgemart.functions.keys import NULL_TEXT, surrogate_key
from lodgemart.staging.bookings import fixed_rate, status_label
from lodgemart.staging.pos import item_label, payment_label
from tests.support import assert_column_transform, evaluate, md5


def test_unmapped_status_defaults_to_unknown(spark):
    cases = {"CNX": "Cancelled", "checked-in": "Checked In", "checked-out": "Unknown"}
    assert_column_transform(spark, status_label, cases | {None: "Unknown"})


def test_unmapped_items_and_payments_pass_through_in_title_case(spark):
    assert_column_transform(
        spark,
        item_label,
        {"KOPI": "Coffee", "duck bowl": "Duck Bowl", "": "", None: None},
    )
    payments = {"gopay": "GoPay", "room charge": "Room Charge", "": "", None: "Unknown"}
    assert_column_transform(spark, payment_label, payments)


def test_parse_bool_defaults_to_false(spark):
    assert_column_transform(
        spark,
        parse_bool,
        {"Yes": True, "1": True, "NO": False, "Y": False, None: False},
    )


def test_unmapped_currency_defaults_to_idr(spark):
    assert_column_transform(spark, fixed_rate, {"USD": 15800.0, "EUR": 1.0, None: 1.0})


def test_surrogate_key_is_md5_of_concatenated_values(spark):
    rows = [("Été", date(2024, 3, 1), -7), ("", None, None)]
    assert evaluate(
        spark, surrogate_key, "name string, day date, number bigint", rows
    ) == [
        md5("Été-2024-03-01--7"),
        md5(f"-{NULL_TEXT}-{NULL_TEXT}"),
    ]
    assert_column_transform(
        spark, surrogate_key, {"GUEST": "33e9232989576b5cfaa06654217d7a1a"}
    )
