from datetime import date, timedelta

from lodgemart.functions.dates import (
    date_layout,
    parse_date,
    repair_end_date,
    safe_date,
)
from lodgemart.staging.pos import DATE_FORMATS
from tests.support import assert_column_transform, evaluate


def test_safe_date_casts_only_complete_iso_dates(spark):
    valid = ["2024-03-01", "2024-3-1", "2024-03-01T10:00", "2024-03-01 anything\n"]
    invalid = [
        "2024",
        "2024-03",
        " 2024-03-01",
        "2024-03-01\n",
        "2023-02-29",
        "0000-01-01",
        "",
    ]
    cases = dict.fromkeys(valid, date(2024, 3, 1)) | dict.fromkeys([*invalid, None])
    assert_column_transform(spark, safe_date, cases | {"0001-01-01": date.min})


def test_leap_year_dates_round_trip_in_all_pos_formats(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    patterns = ("%Y-%m-%d", "%Y%m%d", "%d %b %Y", "%d/%m/%Y", "%m-%d-%Y")
    cases = {day.strftime(pattern): day for day in days for pattern in patterns}
    assert_column_transform(
        spark, lambda column: parse_date(column, DATE_FORMATS), cases
    )


def test_invalid_dates_match_format_but_parse_to_null(spark):
    formats = {
        "31/04/2024": "DD/MM/YYYY",
        "03/25/2024": "DD/MM/YYYY",
        "25-03-2024": "MM-DD-YYYY",
        "01 Foo 2024": "DD Mon YYYY",
        "00000101": "YYYYMMDD",
        "2024-3-1": None,
        "01/02-2024": None,
        None: None,
    }
    assert_column_transform(
        spark, lambda column: date_layout(column, DATE_FORMATS), formats
    )
    assert_column_transform(
        spark, lambda column: parse_date(column, DATE_FORMATS), dict.fromkeys(formats)
    )


def test_end_date_is_repaired_only_when_before_start_date(spark):
    start = date(2024, 2, 28)
    earlier = date(2024, 2, 1)
    cases = {
        (earlier, start, 2): date(2024, 3, 1),
        (start, start, 2): start,
        (earlier, None, 2): earlier,
        (None, start, 2): None,
        (earlier, start, None): None,
        (earlier, start, 2**40): None,
    }
    schema = "end date, start date, days bigint"
    assert evaluate(spark, repair_end_date, schema, cases) == list(cases.values())
