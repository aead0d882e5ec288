"""Publish the marts to the Spark catalog so any session can query them without this library.

Each mart is an external table over its current Parquet directory, so no data is copied. The table
stays pinned to that version until the mart is published again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.marts import descriptions
from lodgemart.marts.design import BOOKINGS, CAMPAIGN, DATE, HOTEL, MARKETING, POS
from lodgemart.marts.star import Star
from lodgemart.operators.frames import create_local_df
from lodgemart.parallel import map_concurrently
from lodgemart.plans.build import build_star
from lodgemart.plans.refresh import MART_TABLES
from lodgemart.quality.suite import DATA_TESTS
from lodgemart.reports import headline
from lodgemart.sources.files import qualify_path
from lodgemart.sources.warehouse import Warehouse

SCHEMA = "analytics_mart"
_DATA_DICTIONARY_SCHEMA = (
    "table_name string, column_name string, position int, table_description string, "
    "column_description string, tests string, refers_to string, row_count bigint, null_rows bigint"
)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _publish_table(warehouse: Warehouse, schema: str, table: str) -> None:
    spark = warehouse.spark
    full_name = f"`{schema}`.{table}"
    description = descriptions.TABLE_DESCRIPTIONS[table]
    if len(warehouse.current_paths(table)) > 1:
        warehouse.compact(table)
    location = qualify_path(spark, *warehouse.current_paths(table))
    partition_col = warehouse.receipt(table).partition_by
    df = warehouse.read(table)
    documented_cols = [
        column for column in df.columns if column in descriptions.COLUMN_DESCRIPTIONS
    ]
    table_schema = descriptions.with_column_comments(df.select(documented_cols).schema)

    if spark.catalog.tableExists(full_name):
        existing = spark.catalog.getTable(full_name)
        if existing.tableType != "EXTERNAL":
            raise FileExistsError(
                f"{full_name} was not published from a warehouse, so it is left alone"
            )
        if not partition_col and (
            existing.description,
            spark.table(full_name).schema,
        ) == (description, table_schema):
            spark.sql(
                f"ALTER TABLE {full_name} SET LOCATION {_quote_sql_literal(location)}"
            )
            return
        spark.sql(f"DROP TABLE {full_name}")
    spark.sql(
        f"CREATE TABLE {full_name} ({table_schema.toDDL()}) USING parquet"
        + (f" PARTITIONED BY ({partition_col})" if partition_col else "")
        + f" COMMENT {_quote_sql_literal(description)} LOCATION {_quote_sql_literal(location)}"
    )
    if partition_col:
        spark.catalog.recoverPartitions(full_name)


def publish_marts(warehouse: Warehouse, schema: str = SCHEMA) -> None:
    """Register the eight stored marts in a catalog schema, with their descriptions as comments."""
    spark = warehouse.spark
    location = _quote_sql_literal(qualify_path(spark, f"{warehouse.root}/catalog"))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {location}")
    map_concurrently(
        spark, lambda table: _publish_table(warehouse, schema, table), MART_TABLES
    )


def build_headline_reports(
    spark: SparkSession, schema: str = SCHEMA
) -> dict[str, DataFrame]:
    """Build the four management reports using only the published tables."""
    bookings, pos_lines, marketing, hotels, dates, campaigns = (
        spark.table(f"`{schema}`.{model.name}")
        for model in (BOOKINGS, POS, MARKETING, HOTEL, DATE, CAMPAIGN)
    )
    return {
        "revenue_by_hotel_month": headline.monthly_revenue(bookings, hotels, dates),
        "fb_spend_per_booking": headline.compute_fanout_spend(
            bookings, headline.aggregate_pos_lines(pos_lines)
        ),
        "completion_by_channel": headline.compute_channel_completion(bookings),
        "roas_by_campaign": headline.compute_campaign_roas(marketing, campaigns),
    }


def build_data_dictionary(spark: SparkSession, schema: str = SCHEMA) -> DataFrame:
    """Return each published column's catalog metadata, data tests and null count."""

    def describe_columns(table: str) -> list[tuple]:
        full_name = f"`{schema}`.{table}"
        df = spark.table(full_name)
        description = spark.catalog.getTable(full_name).description
        row_count, *non_null_counts = df.agg(
            F.count("*"), *map(F.count, df.columns)
        ).first()
        entries = []
        for position, (column, non_null_count) in enumerate(
            zip(df.schema, non_null_counts), start=1
        ):
            checks = [
                c for c in DATA_TESTS if (c.model, c.column) == (table, column.name)
            ]
            tests = ",".join(sorted(check.test for check in checks))
            parent_table = next(
                (check.parent[0] for check in checks if check.parent), None
            )
            metadata = description, column.metadata.get("comment"), tests, parent_table
            entries.append(
                (
                    table,
                    column.name,
                    position,
                    *metadata,
                    row_count,
                    row_count - non_null_count,
                )
            )
        return entries

    entries_by_table = map_concurrently(spark, describe_columns, MART_TABLES)
    return create_local_df(
        spark,
        [row for rows in entries_by_table.values() for row in rows],
        _DATA_DICTIONARY_SCHEMA,
    )


def publish_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish the marts, then return the data dictionary as seen by a new session.

    That session also computes the headline reports, which are stored under their names. Published
    tables outlive the application, so by default their files go under ``spark.sql.warehouse.dir``.
    """
    root = warehouse_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/lodgemart"
    warehouse = Warehouse(spark, root)
    build_star(Star.of(spark, data_dir), warehouse, checks=())
    publish_marts(warehouse)
    analyst_session = spark.newSession()
    for conf_key in (
        "spark.sql.shuffle.partitions",
        "spark.sql.autoBroadcastJoinThreshold",
    ):
        analyst_session.conf.set(conf_key, spark.conf.get(conf_key))
    reports = build_headline_reports(analyst_session)
    map_concurrently(
        spark, lambda name: warehouse.replace(name, reports[name]), reports
    )
    return build_data_dictionary(analyst_session)
