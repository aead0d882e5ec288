import pytest

from lodgemart.cli import main
from lodgemart.jobs import JOBS
from lodgemart.session import MAX_SHUFFLE_PARTITIONS, compute_partition_count
from tests.worked_example import write_extracts

pytestmark = pytest.mark.usefixtures("spark")

REVENUE_PER_HOTEL_SQL = """
    SELECT hotel_name, sum(net_revenue_idr) AS revenue
    FROM fact_bookings JOIN dim_hotel USING (hotel_key)
    WHERE booking_id IN (SELECT booking_id FROM stg_bookings)
    GROUP BY hotel_name
"""


def test_refreshed_warehouse_supports_sql_queries_and_jobs(
    spark, tmp_path, warehouse, capsys
):
    extracts_dir = write_extracts(tmp_path / "extracts")
    assert main(["refresh", extracts_dir, warehouse.root, "--unknown-members"]) == 0

    output_path = str(tmp_path / "answer")
    assert (
        main(["sql", warehouse.root, REVENUE_PER_HOTEL_SQL, "--output", output_path])
        == 0
    )
    revenue = dict(spark.read.parquet(output_path).collect())
    assert revenue == {"Cove": 5_860_000, "Ridge": 200, "Unknown": None}

    for command, expected_output in (
        (["run", "top_products", warehouse.root], "Nasi Goreng"),
        (["tables", warehouse.root], "data_test_results"),
        (["publish", warehouse.root, "--schema", "marts"], ""),
        (
            ["sql", warehouse.root, "DESCRIBE marts.dim_hotel"],
            "in which the hotel lies",
        ),
        (["compact", warehouse.root, "dim_hotel"], "dim_hotel/data-"),
    ):
        capsys.readouterr()
        assert main(command) == 0
        assert expected_output in capsys.readouterr().out


def test_run_writes_tables_to_specified_warehouse(example_data, warehouse):
    assert (
        main(["run", "dim_campaign", example_data, "--warehouse", warehouse.root]) == 0
    )
    assert warehouse.tables() == ["dim_campaign"]


def test_refresh_fails_on_missing_extract(tmp_path, warehouse, capsys):
    assert main(["refresh", str(tmp_path), warehouse.root]) == 1
    assert "raw_bookings.csv is missing" in capsys.readouterr().err


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.split("\n  ")[1:]
    ]
    assert [name for name, description in listed_jobs] == list(JOBS)


def test_shuffle_partition_count_scales_with_input_within_bounds():
    assert compute_partition_count(10**6, cores=8) == 8
    assert compute_partition_count(2**40, cores=8) == 16_384
    assert compute_partition_count(10**15, cores=8) == MAX_SHUFFLE_PARTITIONS
