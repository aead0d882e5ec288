"""Read source tables from a folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodgemart.sources import files
from lodgemart.sources.schemas import SCHEMAS
from lodgemart.sources.warehouse import Warehouse

# Returns a source table by name.
TableReader = Callable[[str], DataFrame]


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a source table stored as plain Parquet (a single file or a folder)."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table using its declared schema.

    ``data_dir`` may contain ``<table>.parquet`` or be a warehouse that the table was loaded into.
    """
    schema = SCHEMAS[table]
    path = table_path(data_dir, table)
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return Warehouse(spark, data_dir).read(table).select(schema.names)
