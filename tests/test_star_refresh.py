"""Test that an incrementally refreshed star schema matches a full rebuild from the same data."""

from collections import Counter

import pytest

from lodgemart.incremental.star_refresh import DELIVERY_ORDER, incremental_star_refresh
from lodgemart.marts.star import Star
from lodgemart.plans.build import CONTROL_AMOUNTS, build_star
from lodgemart.plans.refresh import MART_TABLES, TEST_RESULTS
from lodgemart.quality.checks import unique
from lodgemart.sources.schemas import RAW_SCHEMAS
from lodgemart.staging import layer
from tests.awkward_rows import generate_edge_case_tables, csv_field
from tests.support import (
    SimulatedJobKill,
    assert_matches_spec,
    run_spec_sql,
    stopping,
    write_tables,
)

MUTABLE_TABLES = [name for name in MART_TABLES if name != "dim_date"]
CONTROL_AMOUNTS_BY_TABLE = {
    fact.name: amount for fact, amount in CONTROL_AMOUNTS.items()
}


def make_initial_and_incremental_rows():
    initial_rows = generate_edge_case_tables(seed=1)
    incremental_rows = {name: initial_rows[name][1::2] for name in RAW_SCHEMAS}
    initial_rows |= {name: initial_rows[name][::2] for name in RAW_SCHEMAS}
    # A higher-ranked duplicate replaces this line, removing its hotel and product from the dimensions.
    superseded_row = {
        "pos_transaction_id": "X",
        "hotel_name": "Gone",
        "item_name": "Gone",
    }
    initial_rows["raw_pos_transactions"].append(superseded_row)
    incremental_rows["raw_pos_transactions"].append(
        {"pos_transaction_id": "X", "transaction_date": "x"}
    )
    incremental_rows["raw_customers"].append({"customer_id": "L1"})
    incremental_rows["raw_marketing_performance"].append(
        {"campaign_name": "new", "hotel": "New"}
    )
    return initial_rows, incremental_rows


def landing_records(rows_by_table):
    """Yield records for two files per table: one valid, one rejected for an injected malformed record."""
    for table, rows in rows_by_table.items():
        csv_lines = [
            ",".join(csv_field(row.get(c)) for c in RAW_SCHEMAS[table].names)
            for row in rows
        ]
        for file_name, records in (
            ("sound", csv_lines),
            ("broken", [csv_lines[0], '"open']),
        ):
            for record_no, text in enumerate(["header", *records], start=1):
                yield dict(
                    target_table=table,
                    file_name=file_name,
                    record_no=record_no,
                    record_text=text,
                )


def test_incremental_refresh_matches_full_rebuild_after_each_batch(
    spark, tmp_path, warehouse
):
    rows_by_table, incremental_rows = make_initial_and_incremental_rows()
    data_dir = write_tables(
        tmp_path / "0",
        **rows_by_table | {"landing_records": landing_records(incremental_rows)}
    )
    snapshot_dirs = [data_dir]
    for batch_no, table in enumerate(DELIVERY_ORDER, start=1):
        rows_by_table[table] = rows_by_table[table] + incremental_rows[table]
        snapshot_dirs.append(write_tables(tmp_path / str(batch_no), **rows_by_table))

    def is_second_batch(table, commit):
        return "raw_pos_transactions" in commit.batches

    with stopping(is_second_batch, published=True), pytest.raises(SimulatedJobKill):
        incremental_star_refresh(spark, data_dir, warehouse.root)
    interrupted_df = warehouse.read("fact_pos_transactions")
    assert_matches_spec(
        interrupted_df.drop("created_at", "updated_at"),
        "fact_pos_transactions",
        data_dir,
    )

    report = incremental_star_refresh(spark, data_dir, warehouse.root).collect()
    versions = [
        warehouse.receipt(table).version for table in (*RAW_SCHEMAS, *MART_TABLES)
    ]
    assert incremental_star_refresh(spark, data_dir, warehouse.root).collect() == report
    assert [
        warehouse.receipt(table).version for table in (*RAW_SCHEMAS, *MART_TABLES)
    ] == versions
    assert (len(report), warehouse.row_count(TEST_RESULTS)) == (32, 47)

    metrics = {(row.delivery, row.table_name): row[2:] for row in report}
    for name in MUTABLE_TABLES:
        mart_df = warehouse.read(name).drop("created_at", "updated_at")
        assert_matches_spec(mart_df, name, snapshot_dirs[-1])
        rebuilds = [run_spec_sql(name, snapshot_dir) for snapshot_dir in snapshot_dirs]
        for batch_no, rows in enumerate(rebuilds[1:], start=1):
            old, new = (
                Counter(tuple(r.values()) for r in b)
                for b in (rebuilds[batch_no - 1], rows)
            )
            total = (
                float(sum(r[CONTROL_AMOUNTS_BY_TABLE[name]] or 0 for r in rows))
                if name in CONTROL_AMOUNTS_BY_TABLE
                else None
            )
            expected = (
                len(rows),
                (new - old).total(),
                (old - new).total(),
                pytest.approx(total),
            )
            assert metrics[batch_no, name] == expected, (batch_no, name)

    removed_count = sum(
        metrics[batch_no, "fact_pos_transactions"][2] for batch_no in (2, 4)
    )
    assert (
        0
        < interrupted_df.exceptAll(warehouse.read("fact_pos_transactions")).count()
        <= removed_count
    )
    assert metrics[2, "dim_hotel"][2] == 1 and metrics[4, "fact_bookings"][2] > 0


def test_validating_existing_star_does_not_materialize_pos_lines(
    spark, tmp_path, warehouse, monkeypatch
):
    pos_rows = [{"pos_transaction_id": raw_id} for raw_id in ("a", "a", " a", "b")]
    star = Star.of(spark, write_tables(tmp_path / "raw", raw_pos_transactions=pos_rows))
    materialized_dfs = []
    for name in MART_TABLES:
        warehouse.replace(name, spark.range(1, numPartitions=1))
    monkeypatch.setattr(
        layer, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    checks = [unique("stg_pos_transactions", "pos_transaction_id")]
    (result,) = build_star(
        star, warehouse, checks, gate=False, keep=MART_TABLES
    ).results
    assert (result.failures, result.row_count, len(materialized_dfs)) == (1, 3, 0)
