"""Tests for CSV extracts and landing file ingestion. All rows, valid or malformed, are synthetic."""

import pytest

from lodgemart.sources import csv_records
from lodgemart.sources.extracts import (
    MalformedExtract,
    load_extracts,
    read_extract,
    write_extract,
)
from lodgemart.sources.landing import ingest_landing_files, ingest_quarantine
from lodgemart.sources.schemas import RAW_SCHEMAS
from lodgemart.sources.scratch import materialize
from lodgemart.sources.tables import read_table
from tests.support import assert_same_rows, run_spec_sql, write_tables
from tests.worked_example import write_extracts

MARKETING_TABLE = "raw_marketing_performance"
VALID_RECORD = "1,a,b,c,d,2,3,4.5,6,7,8e2,e,f"
MALFORMED_RECORDS = {
    "long": VALID_RECORD + ",more",
    "short": VALID_RECORD[:-2],
    "word for number": "one" + VALID_RECORD[1:],
    "unclosed quote": VALID_RECORD[:-1] + '"open',
    "stray quote": VALID_RECORD[:-1] + '"a"b',
    "paired quotes inside": VALID_RECORD[:-1] + 'ab"c"d',
    "space after quotes": VALID_RECORD[:-3] + '"a" ,x',
    "stray quotes on two lines": f'{VALID_RECORD}"\n{VALID_RECORD}\n{VALID_RECORD}"',
    "bare carriage return": VALID_RECORD[:-1] + "a\rb",
}
EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "NULL",
        "null",
        "\\N",
        "#note",
        "﻿mark",
        "nul\0byte",
        "back\\",
        '\\"',
        '""',
    ],
    *[
        ",",
        "\n",
        "\r",
        "a\r\nb",
        "\n\nblank lines\n\n",
        '"\n"',
        " 🌴\t",
        "long " * 9000,
        None,
    ],
]


@pytest.fixture
def read(spark, tmp_path):
    """Yield an extract reader that uses small input splits to simulate a large file."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    yield lambda name: read_extract(spark, str(tmp_path), name).collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_extract_round_trips(spark, awkward_data, tmp_path, read):
    edge_cases = [
        {"bookingid": text, "channel": text, "created_at": text}
        for text in EDGE_CASE_TEXTS
    ]
    extra_data_dir = write_tables(tmp_path / "more", raw_bookings=edge_cases)
    df = read_table(spark, awkward_data, "raw_bookings").union(
        read_table(spark, extra_data_dir, "raw_bookings")
    )
    write_extract(df, str(tmp_path), "raw_bookings", rows_per_file=300)
    assert_same_rows(read("raw_bookings"), df.collect())


def test_gzip_extract_round_trips(spark, tmp_path, read):
    edge_cases = [
        {"bookingid": text, "channel": text, "created_at": text}
        for text in EDGE_CASE_TEXTS
    ]
    df = read_table(
        spark, write_tables(tmp_path / "rows", raw_bookings=edge_cases), "raw_bookings"
    )
    write_extract(df, str(tmp_path), "raw_bookings", rows_per_file=8, gzip=True)
    assert len(list(tmp_path.glob("raw_bookings.csv/*.csv.gz"))) == 3
    assert_same_rows(read("raw_bookings"), df.collect())


def test_accepts_crlf_and_missing_trailing_newline(tmp_path, read):
    (tmp_path / "outlet_hotels.csv").write_bytes(
        b'outlet,hotel\r\n"two\r\nlines",a\r\nb,""\r\nc,'
    )
    assert_same_rows(
        read("outlet_hotels"), [("two\r\nlines", "a"), ("b", ""), ("c", None)]
    )


def test_reads_mixed_line_endings_subdirectories_and_long_multiline_records(
    tmp_path, read
):
    multiline_text = "line,\n" * 10_000
    extract_dir = tmp_path / "outlet_hotels.csv"
    (extract_dir / "day=2").mkdir(parents=True)
    (extract_dir / "a.csv").write_bytes(b"outlet,hotel\na,x\r\n\r\nb,x\r\n")
    (extract_dir / "day=2" / "a.csv").write_bytes(
        f'outlet,hotel\r\nc,x\nd,"{multiline_text}"\r\n'.encode()
    )
    assert_same_rows(
        read("outlet_hotels"),
        [("a", "x"), ("b", "x"), ("c", "x"), ("d", multiline_text)],
    )


def test_file_without_multiline_records_is_not_materialized(
    tmp_path, read, monkeypatch
):
    def materialize_and_count(df, **options):
        materialized_df = materialize(df, **options)
        row_counts.append(materialized_df.count())
        return materialized_df

    row_counts = []
    extract_dir = tmp_path / "outlet_hotels.csv"
    monkeypatch.setattr(csv_records, "materialize", materialize_and_count)
    # Data rows identical to the header must be preserved.
    rows = [(f"bar {n}", "x") if n % 1000 else ("outlet", "hotel") for n in range(3000)]
    extract_dir.mkdir()
    (extract_dir / "a.csv").write_text(
        "\n".join(["outlet,hotel", *map(",".join, rows)])
    )
    (extract_dir / "b.csv").write_text('outlet,hotel\n"two\nlines",y\n')
    assert_same_rows(read("outlet_hotels"), [*rows, ("two\nlines", "y")])
    assert max(row_counts) <= 7


@pytest.mark.parametrize(
    "content", [b"outlet,hotel\ra,x\rb,y\r", b"outlet,hotel\nCaf\xe9,x\n"]
)
def test_rejects_unsupported_line_endings_and_encodings(tmp_path, read, content):
    (tmp_path / "outlet_hotels.csv").write_bytes(content)
    with pytest.raises(
        Exception, match="malformed record: (bare carriage return|not UTF-8)"
    ):
        read("outlet_hotels")


@pytest.mark.parametrize("record", MALFORMED_RECORDS.values(), ids=MALFORMED_RECORDS)
def test_read_fails_on_malformed_record(tmp_path, read, record):
    (tmp_path / f"{MARKETING_TABLE}.csv").write_text(
        f"header\n{VALID_RECORD}\n{record}\n{VALID_RECORD}\n"
    )
    with pytest.raises(Exception, match="malformed record"):
        read(MARKETING_TABLE)


@pytest.mark.parametrize("record", MALFORMED_RECORDS.values(), ids=MALFORMED_RECORDS)
def test_failed_load_preserves_existing_table(warehouse, tmp_path, record):
    extracts_dir = write_extracts(tmp_path / "extracts")
    assert load_extracts(warehouse, extracts_dir, [MARKETING_TABLE]) == {
        MARKETING_TABLE: 3
    }
    (tmp_path / "extracts" / f"{MARKETING_TABLE}.csv").write_text(
        f"header\n{VALID_RECORD}\n{record}\n"
    )
    with pytest.raises(MalformedExtract, match=MARKETING_TABLE):
        load_extracts(warehouse, extracts_dir, [MARKETING_TABLE])
    assert warehouse.row_count(MARKETING_TABLE) == 3


def test_nothing_is_loaded_if_an_extract_is_missing(warehouse, tmp_path):
    extracts_dir = write_extracts(tmp_path / "extracts", {MARKETING_TABLE: []})
    with pytest.raises(FileNotFoundError, match="raw_customers"):
        load_extracts(warehouse, extracts_dir, [MARKETING_TABLE, "raw_customers"])
    assert warehouse.tables() == []


def test_only_valid_files_are_loaded_into_raw_tables(spark, awkward_data, warehouse):
    ingest_landing_files(spark, awkward_data, warehouse.root)
    files = run_spec_sql("ingest_landing_files", awkward_data)
    for name in RAW_SCHEMAS:
        expected_count = sum(
            file["loaded_rows"] for file in files if file["target_table"] == name
        )
        assert warehouse.row_count(name) == expected_count


def test_ingest_quarantine_loads_valid_records_exactly_once_across_reruns(
    spark, awkward_data, warehouse
):
    for _ in range(2):
        ingest_quarantine(spark, awkward_data, warehouse.root)
    files = run_spec_sql("ingest_landing_files", awkward_data)
    for name, schema in RAW_SCHEMAS.items():
        table_files = [file for file in files if file["target_table"] == name]
        assert warehouse.read(name).schema == schema
        assert warehouse.row_count(name) == sum(
            f["records"] - f["bad_records"] for f in table_files
        )
