"""Expose warehouse tables as SQL views for analysts."""

from pyspark.sql import DataFrame, SparkSession

from lodgemart.operators.frames import create_local_df
from lodgemart.parallel import map_concurrently
from lodgemart.plans.refresh import SOURCE_TABLES
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.layer import Staging


def create_views(spark: SparkSession, warehouse_dir: str) -> None:
    """Register every published table, and the staging models over the raw tables, as temp views.

    Each view is a snapshot of the current table version and does not reflect later publishes.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = warehouse.tables()
    map_concurrently(
        spark,
        lambda table: warehouse.read(table).createOrReplaceTempView(table),
        tables,
    )
    if set(SOURCE_TABLES) <= set(tables):
        Staging.of(spark, warehouse_dir).create_views()


def list_published_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List each published table's version, row count and number of current and superseded paths."""
    warehouse = Warehouse(spark, warehouse_dir)

    def describe_table(table: str) -> tuple:
        receipt = warehouse.receipt(table)
        superseded = warehouse.superseded_paths(table)
        row_count = warehouse.row_count(table)
        return table, receipt.version, row_count, len(receipt.paths), len(superseded)

    return create_local_df(
        spark,
        map_concurrently(spark, describe_table, warehouse.tables()).values(),
        "table_name string, version int, row_count bigint, paths int, superseded_folders int",
    )
