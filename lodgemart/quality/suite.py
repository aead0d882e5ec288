"""The warehouse's declared data tests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodgemart.marts.design import DATE, DIMENSIONS, FACTS, POS, Dimension
from lodgemart.marts.dimensions import PRODUCT_INPUT_COLUMNS
from lodgemart.marts.star import Star
from lodgemart.parallel import memoize
from lodgemart.quality.checks import (
    ModelReader,
    find_failing_values,
    not_null,
    relationship,
    results_to_df,
    run_checks,
    unique,
)
from lodgemart.sources.scratch import materialize
from lodgemart.staging.layer import Staging

_IDENTIFIER_COLUMNS = (
    *((fact.staging, fact.natural) for fact in FACTS),
    *((table.name, table.key) for table in (*DIMENSIONS, *FACTS)),
)
_FOREIGN_KEYS = [(fact.name, link) for fact in FACTS for link in fact.links]

# Every foreign key in a fact table must be non-null and exist in its dimension.
KEY_TESTS = (
    *(not_null(fact, link.key) for fact, link in _FOREIGN_KEYS),
    *(
        relationship(fact, link.key, link.dimension.name, link.dimension.key)
        for fact, link in _FOREIGN_KEYS
    ),
)
DATA_TESTS = (
    # Staged customer profiles are not yet deduplicated, so their id need not be unique.
    not_null("stg_customers", "customer_id"),
    *(unique(model, column) for model, column in _IDENTIFIER_COLUMNS),
    *(not_null(model, column) for model, column in _IDENTIFIER_COLUMNS),
    *KEY_TESTS,
)


def _unpublished_model_reader(spark: SparkSession, data_dir: str) -> ModelReader:
    """Return a reader for models pruned to the tested columns. Shared inputs are computed once."""
    pos_columns = POS.staged_columns(
        POS.key, *(link.key for link in POS.links), *PRODUCT_INPUT_COLUMNS
    )
    star = Star(Staging.of(spark, data_dir).sharing_pos(*pos_columns))

    def make_key_loader(dimension: Dimension) -> Callable[[], DataFrame]:
        if dimension == DATE:
            return memoize(lambda: star.dimension(DATE))
        return memoize(
            lambda: materialize(star.dimension(dimension).select(dimension.key))
        )

    key_loaders = {
        dimension.name: make_key_loader(dimension) for dimension in DIMENSIONS
    }
    facts = {fact.name: fact for fact in FACTS}

    def read_model(model: str, *columns: str) -> DataFrame:
        if model in key_loaders:
            return key_loaders[model]()
        if model in facts:
            return star.fact(facts[model], *columns)
        return star.staging.model(model, *columns)

    return read_model


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared tests on models built from the current data, without publishing them."""
    results = run_checks(spark, DATA_TESTS, _unpublished_model_reader(spark, data_dir))
    return results_to_df(spark, results).drop("row_count")


def data_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail each test, for debugging."""
    return find_failing_values(
        spark, DATA_TESTS, _unpublished_model_reader(spark, data_dir)
    )
