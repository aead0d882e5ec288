"""Edge-case tests for reports and audits: ties, inclusive bounds and null groups.

Each case returns synthetic source tables and the manually calculated expected rows.
"""

import math
from datetime import date, datetime

import pytest

from lodgemart.jobs import JOBS
from tests.support import assert_same_rows, run_checks_concurrently, write_tables

CASES = {}


def case(build):
    CASES[build.__name__] = build
    return build


def make_rows(columns, *records, **defaults):
    return [
        defaults | dict(zip(columns.split(), record, strict=True)) for record in records
    ]


def lines(columns, *records, **defaults):
    rows = make_rows(columns, *records, **defaults)
    return [{"pos_transaction_id": f"T{n}"} | row for n, row in enumerate(rows)]


def make_change_rows(columns, *records):
    defaults = {"delivered_on": date(2024, 9, 1), "changed_at": datetime(2024, 3, 1)}
    return [
        defaults | {"change_id": n} | row
        for n, row in enumerate(make_rows(columns, *records))
    ]


def make_completed_bookings(columns, *records):
    return make_rows(columns, *records, hotel_name="Cove", booking_status="completed")


def known(*customer_ids):
    return [{"customer_id": customer_id} for customer_id in customer_ids]


def march_date(day):
    return date(2024, 3, day)


@case
def in_stay_spend():
    bookings = make_completed_bookings(
        "bookingid customer_id checkindate check_out_date",
        *[("B1", "C1", "2024-03-01", "2024-03-03")] * 2,
        ("B3", "C1", "2024-03-03", "2024-03-05"),
        ("B2", "C1", "2024-03-03", "2024-03-04"),
        ("B4", "C1", "2024-04-01", "2024-04-02"),
        ("B5", "stranger", "2024-03-01", "2024-03-09"),
    )
    sales = lines(
        "transaction_date total_amount",
        *[
            ("20240301", "1"),
            ("20240303", "10"),
            ("20240305", "100"),
            ("20240305", None),
        ],
        ("20240306", "1000"),
        customer_id="C1",
        hotel_name="Cove",
    )
    tables = dict(
        raw_bookings=bookings, raw_pos_transactions=sales, raw_customers=known("C1")
    )
    return tables, [("B1", 1, 1), ("B2", 1, 10), ("B3", 2, 100), ("B4", 0, 0)]


@case
def rfm_scores():
    sales = lines(
        "customer_id transaction_date total_amount",
        *[("A", "20240301", "5"), ("A", "20240301", "5"), ("B", "20240301", "10")],
        *[("C", "20240301", None), ("C", "20240302", None), ("C", "20250101", "99")],
        *[("D", "20240303", "-1"), ("stranger", "20240309", "7")],
    )
    return dict(raw_pos_transactions=sales, raw_customers=known(*"ABCDE")), [
        ("A", march_date(1), 1, 10, 1, 1, 3),
        ("B", march_date(1), 1, 10, 1, 1, 3),
        ("C", march_date(2), 2, 0, 3, 4, 2),
        ("D", march_date(3), 1, -1, 4, 1, 1),
    ]


@case
def cohort_retention():
    bookings = make_completed_bookings(
        "customer_id checkindate check_out_date",
        ("A", "2023-12-31", "2024-01-01"),
        *[("A", "2024-01-01", "2024-01-02")] * 2,
        ("B", "2023-12-01", "2023-12-02"),
        ("B", "2024-02-01", "2024-02-01"),
        ("C", "2024-01-31", "2024-02-01"),
    )
    return dict(raw_bookings=bookings, raw_customers=known(*"ABC")), [
        ("2023-12", 0, 2, 2, 1.0),
        ("2023-12", 1, 1, 2, 0.5),
        ("2024-01", 0, 1, 1, 1.0),
    ]


@case
def price_outliers():
    teas = [("Tea", price) for price in (9.0, 10.0, 20.0, 40.0, 90.0, 91.0, 0.0)]
    small_sample = [("Pie", price) for price in (1.0, 1.0, 1.0, 99.0)]
    sales = lines(
        "item_name unit_price", *teas, *small_sample, hotel_name="Cove", staff_id="S"
    )
    return dict(raw_pos_transactions=sales), [
        ("T0", "Cove", "Tea", "S", 9, 30.0, "low"),
        ("T5", "Cove", "Tea", "S", 91, 30.0, "high"),
    ]


@case
def pos_sales_trend():
    sales = [
        ("20240229", "100"),
        ("20240301", "10"),
        ("20240307", "-1"),
        ("20250101", "5"),
    ]
    return dict(raw_pos_transactions=lines("transaction_date total_amount", *sales)), [
        ("Unknown", date(2024, 2, 29), 100, 100, 100, None),
        ("Unknown", march_date(1), 10, 110, 10, None),
        *[("Unknown", march_date(day), 0, 110, 10, None) for day in range(2, 7)],
        ("Unknown", march_date(7), -1, 9, 9, None),
    ]


@case
def booking_pace():
    bookings = make_rows(
        "created_at booking_status",
        *[
            ("2024-03-31", None),
            ("2024-03-24", "cnx"),
            ("2024-03-18", None),
            ("2024-03-01", None),
        ],
        ("2024-04-01", "cnx"),
        hotel_name="Cove",
        checkindate="2024-03-31",
    )
    paces = [(0, 4, 1, 1.0), (7, 3, 1, 0.75), (14, 1, 0, 0.25), (30, 1, 0, 0.25)]
    paces += [(60, 0, 0, 0.0), (90, 0, 0, 0.0)]
    return dict(raw_bookings=bookings), [("Cove", "2024-03", *pace) for pace in paces]


@case
def revenue_cube():
    bookings = make_rows(
        "hotel_name booking_status totalrevenue_idr",
        ("Cove", "cnx", 5.0),
        (None, None, None),
        customer_id="C1",
        checkindate="2024-03-31",
    )
    cove = (1, 1, 1, 5.0)
    no_hotel = (1, 0, 1, 0.0)
    total = (2, 1, 1, 5.0)
    return dict(raw_bookings=bookings), [
        (
            hotel_bit + other_bits,
            hotel,
            None,
            None if other_bits % 2 else "2024-Q1",
            *metrics,
        )
        for hotel_bit, hotel, metrics in (
            (0, "Cove", cove),
            (0, None, no_hotel),
            (4, None, total),
        )
        for other_bits in range(4)
    ]


@case
def daily_fx_revenue():
    early = datetime(2024, 3, 1, 9)
    late = datetime(2024, 3, 1, 17)
    quotes = make_rows(
        "rate_date idr_rate published_at",
        *[
            (march_date(1), 30.0, early),
            (march_date(1), 10.0, late),
            (march_date(1), 20.0, late),
        ],
        *[(march_date(2), 0.0, late), (march_date(4), 40.0, late)],
        currency="USD",
    )
    bookings = make_rows(
        "bookingid created_at totalrevenue_idr",
        *[
            ("B1", "2024-02-29", None),
            ("B2", "2024-03-03", 7.0),
            ("B3", "2024-03-04", None),
        ],
        currency="usd",
        ratepernight=1.5,
        nights=2,
    )
    return dict(raw_bookings=bookings, fx_rates=quotes), [
        ("B1", "USD", date(2024, 2, 29), None, 15800.0, 47400.0, 47400.0),
        ("B2", "USD", march_date(3), march_date(1), 20.0, 60.0, 7.0),
        ("B3", "USD", march_date(4), march_date(4), 40.0, 120.0, 120.0),
    ]


@case
def spend_elasticity():
    reports = make_rows(
        "platform spend_idr ad_clicks",
        *[("Root", 1.0, 3), ("Root", 4.0, 6), ("Root", 16.0, 12), ("Root", 9.0, 0)],
        *[("Flat", spend, 1) for spend in (1.0, 2.0, 3.0)],
        *[("Fixed", 7.0, clicks) for clicks in (1, 2, 3)],
        *[("Few", 1.0, 1), ("Few", 2.0, 2), (None, 1.0, 1)],
    )
    return dict(raw_marketing_performance=reports), [
        ("Root", 3, 0.5, math.log(3), 1.0),
        ("Flat", 3, 0.0, 0.0, None),
        ("Fixed", 3, None, None, None),
        ("Few", 2, None, None, None),
    ]


def make_tier_changes():
    return make_change_rows(
        "customer_id changed_at loyalty_tier",
        ("C1", datetime(2024, 3, 5, 0, 1), None),
        ("C1", datetime(2024, 3, 1), "bronze"),
        ("C1", datetime(2024, 3, 3), "silver"),
        ("C1", datetime(2024, 3, 3), "gold"),
        ("C2", datetime(2024, 3, 3), "gold"),
        ("GUEST", datetime(2024, 3, 3), "gold"),
    )


@case
def customer_scd2_history():
    upgraded_at = datetime(2024, 3, 3)
    downgraded_at = datetime(2024, 3, 5, 0, 1)
    return dict(raw_customers=known("C1"), customer_changes=make_tier_changes()), [
        ("C1", 1, None, "Bronze", None, upgraded_at, False),
        ("C1", 2, None, "Gold", upgraded_at, downgraded_at, False),
        ("C1", 3, None, "Bronze", downgraded_at, None, True),
        ("C2", 1, None, "Gold", upgraded_at, None, True),
    ]


@case
def revenue_by_tier_at_booking():
    bookings = make_rows(
        "customer_id created_at totalrevenue_idr",
        *[
            ("C1", "2024-03-02", 1.0),
            ("C1", "2024-03-03", 10.0),
            ("C1", "2024-03-05 12:00", 100.0),
        ],
        *[("C1", None, None), ("C2", "2024-03-02", 2.0), (None, "2024-03-04", 3.0)],
    )
    tables = dict(
        raw_bookings=bookings,
        raw_customers=known("C1"),
        customer_changes=make_tier_changes(),
    )
    return tables, [
        ("Bronze", "Bronze", 1, 1.0),
        ("Gold", "Bronze", 2, 110.0),
        ("Unknown", "Bronze", 1, 0.0),
        ("Unknown", "Gold", 1, 2.0),
        ("Unknown", "Unknown", 1, 3.0),
    ]


@case
def booking_snapshot_diff():
    columns = "bookingid roomtype nights"
    snapshot = make_rows(
        columns, ("B1", "villa", 2), ("B2", "villa", 2), ("B2", None, 3)
    )
    feed = make_change_rows(
        columns,
        *[("B1", "suite", 9), (" B1", "VILLA ", 2), ("B2", "villa", 2)],
        *[("B3", None, None), ("", "suite", 1)],
    )
    return dict(raw_bookings=snapshot, booking_changes=feed), [
        ("B1", 1, "unchanged", ""),
        ("B2", 2, "update", "room_type,nights"),
        ("B3", 3, "insert", ""),
    ]


@case
def duplicate_key_report():
    bookings = [
        ("B1", "villa"),
        (" B1", "VILLA"),
        ("b1", None),
        (None, None),
        (None, None),
    ]
    tables = dict(
        raw_bookings=make_rows("bookingid roomtype", *bookings),
        raw_customers=make_rows(
            "customer_id city", ("", None), (" ", "Kuta"), ("", "Kuta")
        ),
        raw_pos_transactions=make_rows(
            "pos_transaction_id quantity", ("T", 1), ("T", 1), ("T ", 2)
        ),
        raw_marketing_performance=make_rows("row_id", [7], [7], [8]),
    )
    return tables, [
        ("stg_bookings", "B1", 2, 1),
        ("stg_customers", "", 3, 2),
        ("stg_pos_transactions", "T", 2, 2),
        ("stg_marketing_performance", "7", 2, 1),
    ]


@case
def booking_quality_flags():
    valid = dict(
        customer_id="C1",
        checkindate="2024-03-02",
        check_out_date="2024-03-04",
        nights=2,
    )
    valid |= dict(created_at="2024-03-01", booking_status="cnx", totalrevenue_idr=1.0)
    scenarios = {
        "twice": ({}, "1000000"),
        None: ({}, "0000000"),
        "undated": ({"check_out_date": "soon"}, "0100000"),
        "inverted": ({"check_out_date": "2024-03-01"}, "0010000"),
        "same day": ({"check_out_date": "2024-03-02"}, "0001000"),
        "priced": ({"totalrevenue_idr": math.nan, "ratepernight": 1.0}, "0000100"),
        "unpriced": ({"totalrevenue_idr": None}, "0000000"),
        "pending": ({"booking_status": "pending"}, "0000010"),
        "guest": ({"customer_id": "GUEST"}, "0000001"),
    }
    booking_ids = [*scenarios, "twice", None]
    bookings = [valid | scenarios[key][0] | {"bookingid": key} for key in booking_ids]
    expected = [
        (key, *(flag == "1" for flag in scenarios[key][1])) for key in booking_ids
    ]
    return dict(raw_bookings=bookings, raw_customers=known("C1", "GUEST")), expected


@case
def discarded_customer_profiles():
    retained_email = "a@mail.test"
    profiles = make_rows(
        "email city joined_date",
        *[(retained_email, "Kuta", "2024-03-02")] * 2,
        *[("b@mail.test", "Kuta", "2024-03-02"), (retained_email, "Kuta", None)],
        *[(retained_email, None, "2024-03-09"), ("broken", "Kuta", "2024-03-09")],
    )
    return dict(raw_customers=profiles), [
        (None, 2, retained_email, None, retained_email, "tie"),
        (None, 3, "b@mail.test", None, retained_email, "email"),
        (None, 4, retained_email, None, retained_email, "joined_date"),
        (None, 5, retained_email, None, retained_email, "completeness"),
        (None, 6, "broken", None, retained_email, "email_validity"),
    ]


@case
def implied_fx_rates():
    bookings = make_rows(
        "currency totalrevenue_idr",
        *[(None, total) for total in (999.0, 1001.0, 1002.0, 4000.0, 0.0)],
        (" usd", 15_800_000.0),
        ratepernight=500.0,
        nights=2,
    )
    return dict(raw_bookings=bookings), [
        (None, 4, 0.999, 1.0015, 4.0, 1.0, 2),
        ("USD", 1, 15800.0, 15800.0, 15800.0, 15800.0, 1),
    ]


@case
def pos_list_audit():
    sales = [("Bar", "Cove"), (" Bar", "Ridge"), ("Bar", " "), ("bar", "Cove")]
    tables = dict(
        raw_pos_transactions=lines("outlet_name hotel_name", *sales, item_name="kopi"),
        outlet_hotels=make_rows(
            "outlet_name hotel_name", ("Bar", "Cove"), ("Shut", "Dune")
        ),
        menu_categories=make_rows("item_name category", ("Coffee", "Beverage")),
    )
    return tables, [
        ("outlet_hotels", "Bar", "Cove", 3, 1, 1),
        ("outlet_hotels", "bar", None, 1, 0, 0),
        ("menu_categories", "Coffee", "Beverage", 4, 4, 0),
    ]


@case
def email_audit():
    emails = [
        "a@mail.test",
        " A @Mail.test",
        None,
        " ",
        "a@mail",
        "@mail.test",
        "a@@mail.test",
    ]
    tables = dict(
        raw_customers=make_rows("email", *zip(emails)),
        raw_bookings=make_rows("customer_email", ["nobody"], ["a\tb@mail.test"]),
    )
    return tables, [
        ("raw_customers", "valid", 2, 1, 1),
        ("raw_customers", "missing", 2, 1, 0),
        *[
            ("raw_customers", issue, 1, 0, 1)
            for issue in ("no_domain", "no_name", "several_at_signs")
        ],
        *[("raw_bookings", issue, 1, 0, 1) for issue in ("no_at_sign", "white_space")],
    ]


@case
def feed_delivery_report():
    feed = make_change_rows(
        "bookingid changed_at delivered_on",
        *[
            ("B1", datetime(2024, 3, 3), march_date(4)),
            ("B2", datetime(2024, 3, 3), march_date(4)),
        ],
        *[
            ("B1", datetime(2024, 3, 1, 23), march_date(11)),
            ("B2", datetime(2024, 3, 3), march_date(11)),
        ],
        (" ", datetime(2024, 3, 10), march_date(11)),
    )
    return dict(booking_changes=feed), [
        ("booking_changes", march_date(4), 2, 0, 2, 0, 1),
        ("booking_changes", march_date(11), 3, 1, 2, 1, 10),
    ]


@case
def fb_spend_by_hotel():
    sales = [("C1", "Cove", "30"), ("C1", "Ridge", "500"), (None, "Cove", "7000")]
    tables = dict(
        raw_bookings=make_completed_bookings(
            "customer_id", ["C1"], ["C1"], ["C2"], [None]
        ),
        raw_pos_transactions=lines("customer_id hotel_name total_amount", *sales),
        raw_customers=known("C1", "C2"),
    )
    return tables, [("Cove", 2, 3, 30, 10.0)]


@case
def weekday_stay_pattern():
    bookings = make_completed_bookings(
        "checkindate check_out_date created_at nights totalrevenue_idr",
        ("2024-03-29", "2024-04-01", "2024-03-03", 3, 5.0),
        ("2024-03-01", "2024-03-11", None, 10, None),
        ("2024-12-31", "2025-01-01", "2024-03-02", 1, 9.0),
    )
    return dict(raw_bookings=bookings), [(2024, 1, "Friday", "Monday", 2, 1, 6.5, 5.0)]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")

    def check_case(name):
        tables, expected = CASES[name]()
        result_df = JOBS[name](spark, write_tables(base_dir / name, **tables))
        assert_same_rows(result_df.collect(), expected)

    return run_checks_concurrently(check_case, CASES)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(outcomes, name):
    outcomes[name].result()


def test_prior_year_uses_same_weekday_364_days_earlier(spark, tmp_path):
    sales = lines("transaction_date total_amount", ("20230303", "7"), ("20240302", "1"))
    trend_df = JOBS["pos_sales_trend"](
        spark, write_tables(tmp_path, raw_pos_transactions=sales)
    )
    prior_year_df = trend_df.select("date_day", "prior_year").dropna()
    assert dict(prior_year_df.collect()) == {march_date(1): 7, march_date(2): 0}
