"""Test every job against its SQL spec, on both realistic and edge-case data."""

import pytest

from lodgemart.jobs import JOBS
from lodgemart.reports import baskets
from lodgemart.sql_specs import find_spec_files
from tests.support import (
    assert_matches_spec,
    large_table_plans,
    table,
    run_checks_concurrently,
)

JOBS_WITH_SPECS = [name for name in JOBS if name in find_spec_files()]


def get_selected_jobs(request, test_func):
    """Return the job names selected for a test, so selecting one job does not run them all."""
    items = request.session.items
    return [
        item.callspec.params["name"]
        for item in items
        if item.originalname == test_func.__name__
    ]


def compare_jobs_to_specs(spark, job_names, data_dir):
    return run_checks_concurrently(
        lambda name: assert_matches_spec(JOBS[name](spark, data_dir), name, data_dir),
        job_names,
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_data):
    return compare_jobs_to_specs(
        spark, get_selected_jobs(request, test_job_matches_its_sql), sample_data
    )


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_data):
    with large_table_plans(spark):
        job_names = get_selected_jobs(
            request, test_job_matches_its_sql_on_awkward_rows_with_hot_keys_split
        )
        return compare_jobs_to_specs(spark, job_names, awkward_data)


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_its_sql(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_its_sql_on_awkward_rows_with_hot_keys_split(on_awkward, name):
    on_awkward[name].result()


@pytest.mark.parametrize("name", ["product_pairs", "frequent_item_sets"])
def test_basket_jobs_match_sql_with_small_slice_size(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(baskets, "SLICE_ITEMS", 2)
    assert_matches_spec(JOBS[name](spark, awkward_data), name, awkward_data)


def test_infrequent_items_in_large_baskets_are_pruned_before_pairing(spark):
    purchases = [
        (customer, "Bar", "day", item)
        for customer in "abc"
        for item in ("rice", "tea", *(f"{customer}{n}" for n in range(3000)))
    ]
    schema = "customer_id string, outlet_name string, transaction_date string, item_name string"
    basket_data = baskets.build_baskets(table(spark, schema, purchases))
    _, frequent_items_df = basket_data.of_common_items(baskets.MIN_PAIR_BASKETS)
    assert (
        baskets.generate_item_pairs(frequent_items_df).collect()
        == [("rice", "tea")] * 3
    )
    assert baskets.compute_pair_lift(basket_data).collect() == [
        ("rice", "tea", 3, 3, 3, 1)
    ]
