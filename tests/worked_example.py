"""A small sample dataset whose expected results can be calculated by hand.

All names, addresses and numbers are synthetic test data.
"""

from collections.abc import Mapping
from pathlib import Path

from lodgemart.sources.schemas import SCHEMAS
from tests.awkward_rows import csv_field

BOOKINGS = [
    (
        " B1 ",
        "Cove",
        "deluxe suite",
        "C1",
        "Ana",
        "  ANA @Mail.test ",
        "2024-01-10",
        "2024-01-13",
    )
    + (
        3,
        "completed",
        "walk-in",
        "roomhop.test",
        1e6,
        "idr",
        3e6,
        0.1,
        "Yes",
        "2024-01-06",
    ),
    ("B2", "Cove", "villa", "C2", "", "bob@mail.test", "2024-02-10", "2024-02-08")
    + (
        2,
        "cnx",
        "online",
        "direct",
        100.0,
        "usd",
        None,
        None,
        "no",
        "2024-02-01T09:30",
    ),
    ("B3", None, "villa", "C9", "Cy", None, "31/01/2024", "2024-02-02")
    + (2, "checked-out", "", "agent", None, "SGD", None, 0.2, "None", None),
    ("B4", "Ridge", "suite", None, "Di", "di@mail.test", "2024-03-01", None)
    + (4, "NO_SHOW", "Online", "direct", 50.0, "EUR", None, 0.0, "1", "2024-02-20"),
]
CUSTOMERS = [
    ("C1", "Ana ", "ANA@mail.test", "0811", "Kuta", "ID", "gold", "2023-01-01"),
    ("C1", "Ana W", "ana.work", "0812", "Kuta", "ID", "gold", "2023-05-01"),
    ("C2", "Bob", "bob@mail.test", None, "Ubud", "AU", None, "2022-01-01"),
    ("C2", "Bob B", "bob2@mail.test", "0813", "Ubud", "AU", "silver", "2021-01-01"),
    ("C3", "Cy", "b@mail.test", None, None, None, None, "2022-01-01"),
    ("C3", "Cy", "a@mail.test", None, None, None, None, "2022-01-01"),
]
POS_TRANSACTIONS = [
    ("T1", "Cove Bar", "Ridge", "2024-01-11", "C1", "nasi_goreng", None)
    + (2, 5e4, "IDR 100,000", "cc", "S1"),
    ("T1", "Cove Bar", "Ridge", "20240111", "C1", "nasi_goreng", None)
    + (3, 5e4, "IDR 150,000", "cc", "S1"),
    (
        "T2",
        "Stall",
        None,
        "05 Jan 2024",
        None,
        "kopi",
        "Snack",
        1,
        None,
        "25,000",
        "gopay",
        "S2",
    ),
    (
        "T3",
        "Dune Bar",
        None,
        "15/01/2024",
        "C1",
        "coctail",
        None,
        2,
        8e4,
        None,
        "e-cheque",
        "S3",
    ),
    (
        "T4",
        "Stall",
        "Ridge",
        "01-15-2024",
        "C8",
        "Mystery dish",
        None,
        0,
        None,
        "10",
        None,
        "S4",
    ),
    (
        "T5",
        "Cove Bar",
        None,
        "13-13-2024",
        "C1",
        "ice cream",
        "Dessert",
        1,
        3e4,
        "3E4",
        "ovo",
        "",
    ),
]
MARKETING_REPORTS = [
    (
        1,
        " summer ",
        "search-ads",
        "Cove",
        "2024-01-05",
        100,
        10,
        None,
        1,
        1,
        5e5,
        None,
        "couples",
    ),
    (
        2,
        "SUMMER",
        "VIDEO",
        "Cove",
        "2024-01-06",
        200,
        20,
        2.5e5,
        2,
        1,
        7.5e5,
        "A1",
        "families",
    ),
    (3, None, "video", "Cove", "bad", 300, 30, 1000.0, 0, 0, 0.0, "A2", None),
]
ROWS_BY_TABLE = {
    "raw_bookings": BOOKINGS,
    "raw_customers": CUSTOMERS,
    "raw_pos_transactions": POS_TRANSACTIONS,
    "raw_marketing_performance": MARKETING_REPORTS,
    "outlet_hotels": [("Cove Bar", "Cove"), ("Dune Bar", "Dune")],
    "menu_categories": [("Nasi Goreng", "Food"), ("Coffee", "Beverage")],
}
# The first two rows of each table pass every data test.
VALID_ROWS_BY_TABLE = {name: rows[:2] for name, rows in ROWS_BY_TABLE.items()}


def tables(rows: Mapping[str, list[tuple]] = ROWS_BY_TABLE) -> dict[str, list[dict]]:
    return {
        name: [dict(zip(SCHEMAS[name].names, row)) for row in rows[name]]
        for name in rows
    }


def write_extracts(
    output_dir: Path, rows: Mapping[str, list[tuple]] = ROWS_BY_TABLE
) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, records in rows.items():
        lines = [
            ",".join(map(csv_field, record))
            for record in (SCHEMAS[name].names, *records)
        ]
        (output_dir / f"{name}.csv").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return str(output_dir)
