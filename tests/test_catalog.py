"""Tests that marts are published as documented catalog tables a new session can query in SQL."""

from dataclasses import replace

import pytest

from lodgemart.marts import descriptions
from lodgemart.marts.design import BOOKINGS, HOTEL
from lodgemart.marts.star import Star
from lodgemart.plans.catalog import (
    build_data_dictionary,
    publish_catalog,
    publish_marts,
)
from lodgemart.staging.layer import STAGING_MODELS
from tests.support import assert_matches_spec, write_tables
from tests.worked_example import VALID_ROWS_BY_TABLE, tables

EXPECTED_QUERY_RESULTS = {
    """SELECT year_month, sum(net_revenue_idr) FROM fact_bookings JOIN dim_hotel USING (hotel_key)
       JOIN dim_date ON date_key = check_in_date_key WHERE hotel_name = 'Ridge' GROUP BY ALL""": (
        ("2024-03", 200)
    ),
    """SELECT count(DISTINCT booking_id), sum(total_amount)
       FROM fact_pos_transactions JOIN fact_bookings USING (hotel_key, customer_key)
       WHERE booking_status LIKE 'Checked %'""": (
        1,
        180_000,
    ),
    "SELECT channel, count(*) FROM fact_bookings GROUP BY ALL HAVING count(*) > 1": (
        "Online",
        2,
    ),
    """SELECT campaign_name, try_divide(sum(revenue_generated_idr), sum(spend_idr))
       FROM dim_campaign JOIN fact_marketing_daily USING (campaign_key)
       WHERE campaign_name IS NOT NULL GROUP BY ALL""": (
        "SUMMER",
        5,
    ),
}
REPORT_NAMES = (
    "revenue_by_hotel_month fb_spend_per_booking completion_by_channel roas_by_campaign"
)


def analyst_session(spark):
    session = spark.newSession()
    session.sql("USE analytics_mart")
    return session


def test_published_marts_are_queryable_in_sql_and_reflect_rebuilds(
    spark, example_data, tmp_path, warehouse
):
    catalog_rows = publish_catalog(spark, example_data, warehouse.root).collect()
    entries = {
        (row.table_name, row.column_name): (row.position, *row[5:])
        for row in catalog_rows
    }
    assert len(catalog_rows) == len(entries) == 88
    assert entries["fact_bookings", "booking_key"] == (1, "not_null,unique", None, 4, 0)
    check_in_entry = entries["fact_bookings", "check_in_date_key"]
    assert check_in_entry == (5, "not_null,relationships", "dim_date", 4, 1)
    assert entries["dim_date", "updated_at"] == (12, "", None, 1827, 0)
    for row in catalog_rows:
        assert row.table_description == descriptions.TABLE_DESCRIPTIONS[row.table_name]
        assert (
            row.column_description == descriptions.COLUMN_DESCRIPTIONS[row.column_name]
        )
    for view in STAGING_MODELS:
        assert all(column.metadata["comment"] for column in spark.table(view).schema)
    for query, expected_row in EXPECTED_QUERY_RESULTS.items():
        assert analyst_session(spark).sql(query).collect() == [expected_row]
    for report in REPORT_NAMES.split():
        assert_matches_spec(warehouse.read(report), report, example_data)

    smaller_star = Star.of(
        spark, write_tables(tmp_path / "smaller", **tables(VALID_ROWS_BY_TABLE))
    )
    replace(smaller_star, facts_by_day=True).store(BOOKINGS, warehouse)
    warehouse.append(HOTEL.name, warehouse.read(HOTEL.name).limit(1))
    for _ in range(2):
        publish_marts(warehouse)
    rebuilt_rows = build_data_dictionary(analyst_session(spark)).collect()
    assert {(*row[:2], *row[3:7]) for row in rebuilt_rows} == {
        (*row[:2], *row[3:7]) for row in catalog_rows
    }
    row_counts = {row.table_name: row.row_count for row in rebuilt_rows}
    assert (
        row_counts["fact_bookings"],
        row_counts["dim_hotel"],
        row_counts["dim_date"],
    ) == (2, 4, 1827)
    assert spark.table("analytics_mart.dim_hotel").count() == 4

    spark.sql("CREATE SCHEMA occupied")
    spark.range(3).write.saveAsTable("occupied.dim_date")
    with pytest.raises(FileExistsError):
        publish_marts(warehouse, "occupied")
    assert spark.table("occupied.dim_date").count() == 3
