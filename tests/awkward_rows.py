"""Source tables sampled from small pools of edge-case values to produce many ties and collisions.

All names, addresses, numbers and malformed records are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from lodgemart.sources.schemas import RAW_SCHEMAS

NAN, INFINITY = float("nan"), float("inf")
NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

BLANK_VALUES = [None, "", " ", f"\t{NO_BREAK}"]
CUSTOMER_IDS = [
    *["C1"] * 14,
    *(f"C{n}" for n in range(2, 22)),
    " C2\n",
    "c1",
    "GUEST",
    *BLANK_VALUES,
]
LATE_ARRIVING_CUSTOMER_IDS = ["L1", "L1", "L2", " L2", "L3"]
LINE_IDS = [*[None] * 200, *(f"T{n}" for n in range(600)), *[" T1", "", " "] * 3]
HOTELS = [
    *["Cove"] * 8,
    *["Ridge"] * 4,
    f"{WIDE_SPACE}Cove ",
    "COVE",
    "Éze",
    *BLANK_VALUES,
]
LABELS = [
    "walk-in GUEST",
    " o'neil 2nd",
    "éTÉ/été",
    "a\tb(c)d\\e",
    "Direct",
    "DIRECT",
    *BLANK_VALUES,
]
DAYS = [
    str(date(2024, 2, 25) + timedelta(n))
    for n in (0, 1, 2, 3, 4, 5, 7, 9, 40, 190, 200, -364)
]
DATES = [
    *DAYS * 5,
    *["2024-3-1", "2024-03-02T10:00", "2024-03-02 junk\n", "2023-02-29", "0000-01-01"],
    *[
        "0001-01-01",
        "9999-12-31",
        "2019-12-31",
        "2020-01-01",
        "2024-12-31",
        "2025-01-01",
    ],
    *[" 2024-03-01", "2024", "2024-03-01\n", "1582-10-10", "01/03/2024", *BLANK_VALUES],
]
POS_DATES = [
    *[
        "2024-02-29",
        "20240301",
        "01 mar 2024",
        "02/03/2024",
        "02-27-2024",
        " 2024-02-26\t",
    ]
    * 6,
    *[
        "2023-03-03",
        "29 FEB 2023",
        "31/04/2024",
        "13-13-2024",
        "01 Foo 2024",
        "00000101",
    ],
    *["2024-3-1", "03/25/2024", "19700101", "01/02-2024", "00/01/2024", *BLANK_VALUES],
]
DOUBLES = [
    *[100.0, 100.0, 250.5, 1_580_000.0, 1_581_580.0, 33.333333333] * 3,
    *[
        0.0,
        -0.0,
        -12.25,
        5e-10,
        0.1234567895,
        1000.0,
        NAN,
        INFINITY,
        1e30,
        None,
        None,
        None,
    ],
]
MONEY_STRINGS = [
    *[
        "IDR 1,000",
        "100",
        "300.0",
        "2.2E+02",
        "-50",
        " 7 IDR",
        "+.5",
        "5.",
        "0.0000000005",
    ],
    *["Rp 5", "idr 5", "1e40", "1 000", "NaN", "ID,R5", "(5)", *BLANK_VALUES],
]
STATUSES = [
    *["checked in", "COMPLETED ", "Checked_Out"] * 3,
    "cnx",
    "Cancel",
    "no-show",
    "confirm",
]
ITEMS = [
    *["kopi", "Coffee (HOT)", "taco", "TACO ", "duck bowl", "nasi_goreng", "Açaí"] * 3,
    *BLANK_VALUES,
]
NAMES = [
    *["Ana Lim", "ana lim", "Ana Lin", "Anna Lim", "Ana Lmi", "Ána Lim", "Ana Lim🌴"],
    *["A", "B", "Ab"],
]
EMAILS = [
    *(f"guest{n}@mail.test" for n in range(90)),
    *["none@desk.test"] * 15,
    *[" A B@Mail.test", "a@b", "a@.b", "a@b.", "a@@b.c", "a\t@b.c", "a\v@b.c", "a@b.."]
    * 3,
    *BLANK_VALUES * 3,
]
PHONES = [
    *(f"+999 {n:07d}" for n in range(120)),
    "(999)0000001",
    "123456",
    "n/a",
    *BLANK_VALUES * 10,
]

VALUE_POOLS = {
    "raw_bookings": {
        "bookingid": [
            *["B1"] * 40,
            *(f"B{n}" for n in range(400)),
            " B2",
            *BLANK_VALUES * 3,
        ],
        "hotel_name": HOTELS,
        "roomtype": LABELS,
        "customer_id": [*CUSTOMER_IDS, *LATE_ARRIVING_CUSTOMER_IDS],
        "customername": [
            'say "hi", ok',
            "two\nlines",
            "back\\",
            "NULL",
            "\\N",
            "a\r\nb",
            *BLANK_VALUES,
        ],
        "customer_email": EMAILS,
        "checkindate": DATES,
        "check_out_date": DATES,
        "nights": [1, 1, 2, 3, 5, 0, -2, 2**40, -(2**40), None],
        "booking_status": [*STATUSES, "checked-out", None],
        "channel": LABELS,
        "bookingsource": LABELS,
        "ratepernight": DOUBLES,
        "currency": ["IDR", "usd", "USD", " SGD", "AUD", "EUR", *BLANK_VALUES],
        "totalrevenue_idr": DOUBLES,
        "discount_pct": [0.0, 0.125, 1.0, 10.0, NAN, None],
        "is_loyalty_member": ["Yes", " 1", "no", "Y", None],
        "created_at": DATES,
    },
    "raw_customers": {
        "customer_id": [*CUSTOMER_IDS * 2, *(f"C{n}" for n in range(22, 60))],
        "full_name": [*NAMES, *BLANK_VALUES],
        "email": EMAILS,
        "phone": PHONES,
        "city": ["Ubud", "UBUD", "ubud ", "Kuta", None, ""],
        "nationality": ["ID", "NA", None],
        "loyalty_tier": ["gold", "SILVER", "Gold+", None, " "],
        "joined_date": ["2020-01-01", "2021-1-1", "junk", None],
    },
    "raw_pos_transactions": {
        "pos_transaction_id": LINE_IDS,
        "outlet_name": [
            *["Cove Bar"] * 8,
            " Ridge Grill",
            "cove bar",
            "Stall",
            *BLANK_VALUES,
        ],
        "hotel_name": [*HOTELS, "Unknown", "Only Here"],
        "transaction_date": POS_DATES,
        "customer_id": [*CUSTOMER_IDS, *LATE_ARRIVING_CUSTOMER_IDS],
        "item_name": ITEMS,
        "category": ["Food", "food", "Snack", *BLANK_VALUES],
        "quantity": [1, 1, 2, 3, 3, 7, 0, -3, 3_000_000_000, None],
        "unit_price": DOUBLES,
        "total_amount": MONEY_STRINGS,
        "payment_method": ["CC", "cash ", "gopay", "bank-transfer", *BLANK_VALUES],
        "staff_id": ["S1", " S2", None],
    },
    "raw_marketing_performance": {
        "row_id": [*range(-2, 200), None, None],
        "campaign_name": [
            "été",
            "ÉTÉ ",
            "summer  sale",
            "summer sale",
            "Unknown",
            *BLANK_VALUES,
        ],
        "platform": LABELS,
        "hotel": HOTELS,
        "report_date": DATES,
        "impressions": [0, 1000, None],
        "ad_clicks": [0, 5, 80, -1, None],
        "spend_idr": DOUBLES,
        "conversions": [0, 2, None],
        "bookings_generated": [0, 0, 1, None],
        "revenue_generated_idr": DOUBLES,
        "ad_creative_id": ["A1", *BLANK_VALUES],
        "target_audience": LABELS,
    },
    "market_ad_spend": {
        "market_id": [1, 1, 2, 3],
        "spend_date": [*map(date.fromisoformat, DAYS), date(1999, 1, 1)],
        "platform": LABELS,
        "spend_idr": DOUBLES,
    },
    "market_bookings": {
        "market_id": [1, 1, 2, 4],
        "booked_on": [*map(date.fromisoformat, DAYS), date(2099, 1, 1)],
        "net_revenue_idr": DOUBLES,
    },
}
ROW_COUNTS = dict(zip(RAW_SCHEMAS, (500, 200, 1200, 250)))
CHANGE_TIMESTAMPS = [
    datetime(2024, 2, 26) + timedelta(hours=h)
    for h in (0, 0, 6, 5.999, 24, 47, 72, 100)
]
MALFORMED_FIELDS = [
    *['a"b', '"open', '"a"b', '""', '"5"'],
    *[" 5", "five", "9" * 19, "+7", "-Inf", "1e3", "a,b"],
]


def _generate_row(rng: random.Random, table: str, **overrides: list) -> dict:
    return {
        name: rng.choice(pool)
        for name, pool in (VALUE_POOLS[table] | overrides).items()
    }


def _generate_change_feed(
    rng: random.Random, table: str, **overrides: list
) -> list[dict]:
    delivery_dates = [date(2024, 3, day) for day in (4, 11, 18)]
    return [
        _generate_row(
            rng,
            table,
            change_id=[n],
            delivered_on=delivery_dates,
            changed_at=CHANGE_TIMESTAMPS,
            **overrides,
        )
        for n in range(-5, 150)
    ]


def csv_field(value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, float):
        return repr(value).replace("nan", "NaN").replace("inf", "Inf")
    text = str(value)
    needs_quotes = not text or any(char in text for char in ',"\r\n')
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_landing_records(rng: random.Random) -> list[dict]:
    records = []
    for file_index, table in enumerate([*RAW_SCHEMAS] * 6):
        for record_no in range(1, rng.choice([2, 8, 25])):
            fields = [csv_field(value) for value in _generate_row(rng, table).values()]
            if file_index % 3 and rng.random() < 0.6:
                fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
            text = ",".join(fields)
            records.append(
                {
                    "record_id": len(records),
                    "target_table": "raw_spa" if file_index == 5 else table,
                    "file_name": f"delivery{file_index // 2}.csv",
                    "record_no": record_no,
                    "record_text": (
                        rng.choice([*[text] * 20, None, ""]) if file_index % 3 else text
                    ),
                }
            )
    return records


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables. Even seeds add a real hotel and product named 'Unknown'."""
    rng = random.Random(seed)
    tables = {
        table: [_generate_row(rng, table) for _ in range(row_count)]
        for table, row_count in ROW_COUNTS.items()
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=20)
    if seed % 2 == 0:
        tables["raw_marketing_performance"][0]["hotel"] = "Unknown"
        tables["raw_pos_transactions"].append(
            {"pos_transaction_id": "U", "item_name": "unknown"}
        )
    else:
        tables["raw_bookings"] = [
            row | {"created_at": min(row["created_at"] or "", "2024-02-28")}
            for row in tables["raw_bookings"]
        ]
    fx_rate_pools = {
        "rate_date": [date(2024, 2, 26), date(2024, 2, 28), date(2024, 3, 2)],
        "currency": ["USD", "SGD", "EUR", "IDR", "usd", ""],
        "idr_rate": [15000.0, 15100.5, 16000.0, 0.0, -1.0, NAN, INFINITY, None],
        "published_at": CHANGE_TIMESTAMPS[:3],
    }
    changed_booking_ids = [
        *["B1"] * 20,
        *(f"B{n}" for n in range(380, 420)),
        " B2",
        *BLANK_VALUES,
    ]
    return tables | {
        "booking_changes": _generate_change_feed(
            rng, "raw_bookings", bookingid=changed_booking_ids
        ),
        "customer_changes": _generate_change_feed(
            rng,
            "raw_customers",
            customer_id=[*CUSTOMER_IDS, *LATE_ARRIVING_CUSTOMER_IDS],
            email=["a@mail.test", "b@mail.test", None],
        ),
        "landing_records": _generate_landing_records(rng),
        "fx_rates": [
            {name: rng.choice(pool) for name, pool in fx_rate_pools.items()}
            for _ in range(70)
        ],
        "outlet_hotels": [
            {"outlet_name": "Cove Bar", "hotel_name": "Cove"},
            {"outlet_name": "Ridge Grill", "hotel_name": "Ridge"},
            {"outlet_name": "Closed Kiosk", "hotel_name": "No Lines"},
        ],
        "menu_categories": [
            {"item_name": "Coffee", "category": "Beverage"},
            {"item_name": "Taco", "category": "Food"},
        ],
        "market_ad_spend": [_generate_row(rng, "market_ad_spend") for _ in range(200)],
        "market_bookings": [_generate_row(rng, "market_bookings") for _ in range(60)],
    }
