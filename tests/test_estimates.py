"""Compare sketch-based reports with exact results on inputs that exceed sketch capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lodgemart.functions.text import WHITE_SPACE
from lodgemart.reports import estimates
from tests.awkward_rows import generate_edge_case_tables
from tests.support import run_sql, run_spec_sql, write_tables


@pytest.fixture(scope="module")
def busy_data(tmp_path_factory):
    rng = random.Random(0)
    tables = generate_edge_case_tables(seed=2)
    repeat_customers = ["tours"] * 10_000 + ["desk"] * 70 + ["rare"] * 25
    customers = repeat_customers + [f"G{i}" for i in range(20_000)]
    tables["raw_pos_transactions"] += [
        {
            "pos_transaction_id": f"X{i}",
            "hotel_name": rng.choice(["Cove", "Cove", "Ridge"]),
            "transaction_date": f"2024-0{rng.randint(1, 3)}-15",
            "customer_id": customer,
            "total_amount": str(round(rng.lognormvariate(11, 1))),
        }
        for i, customer in enumerate(rng.sample(customers, len(customers)))
    ]
    return write_tables(tmp_path_factory.mktemp("busy"), **tables)


@pytest.fixture(scope="module")
def lines(busy_data):
    return run_spec_sql("stg_pos_transactions", busy_data)


def test_distinct_diners_are_within_tolerance_at_every_grouping_level(
    spark, busy_data, lines, warehouse
):
    diners = defaultdict(list)
    for line in lines:
        day = line["transaction_date"]
        if line["customer_id"] and day and 2020 <= day.year <= 2024:
            for hotel in (line["hotel_name"], None):
                for month in (f"{day:%Y-%m}", None):
                    diners[hotel, month].append(line["customer_id"])

    results = estimates.approx_distinct_diners(
        spark, busy_data, warehouse.root
    ).collect()
    assert len(results) == len(diners)
    for hotel, month, line_count, estimate in results:
        assert line_count == len(diners[hotel, month])
        assert estimate == pytest.approx(len(set(diners[hotel, month])), rel=0.03)
    assert warehouse.row_count(estimates.DINER_SKETCHES) == sum(map(all, diners))


def test_quantiles_are_observed_values_within_rank_tolerance(spark, busy_data, lines):
    groups = defaultdict(list)
    for line in lines:
        if line["total_amount"] is not None:
            groups[line["hotel_name"], line["category"]].append(
                float(line["total_amount"])
            )

    results = estimates.approx_spend_quantiles(spark, busy_data).collect()
    assert len(results) == len(groups)
    for row in results:
        amounts = sorted(groups[row.hotel_name, row.category])
        assert row.line_count == len(amounts)
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in amounts
            assert bisect_left(amounts, row[name]) <= (quantile + 0.005) * len(amounts)
            assert bisect_right(amounts, row[name]) >= (quantile - 0.005) * len(amounts)


def test_heavy_hitters_include_frequent_and_exclude_infrequent_customers(
    spark, busy_data
):
    _, raw_rows = run_sql("SELECT customer_id FROM raw_pos_transactions", busy_data)
    counts = Counter(
        filter(None, ((customer or "").strip(WHITE_SPACE) for (customer,) in raw_rows))
    )
    total = counts.total()

    results = estimates.approx_heavy_customers(spark, busy_data).collect()
    heavy_hitters = {
        customer for customer, count in counts.items() if count >= 0.002 * total
    }
    assert {"tours", "desk"} <= heavy_hitters <= {row.customer_id for row in results}
    for customer, estimate, total_lines in results:
        assert counts[customer] >= 0.001 * total
        assert estimate == pytest.approx(counts[customer], abs=0.001 * total)
        assert total_lines == total
