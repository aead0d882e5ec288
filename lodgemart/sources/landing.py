"""Ingest landed CSV records into the raw tables, rejecting bad files or quarantining bad rows."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.operators.frames import (
    ColumnSteps,
    select_with_pushdown_barrier,
    apply_column_steps,
)
from lodgemart.operators.skew import skew_join
from lodgemart.parallel import map_concurrently
from lodgemart.sources.records import (
    field_texts,
    is_misquoted,
    detect_schema_error,
    split_fields,
    cast_fields,
)
from lodgemart.sources.schemas import RAW_SCHEMAS, SCHEMAS
from lodgemart.sources.scratch import materialize
from lodgemart.sources.tables import read_table
from lodgemart.sources.warehouse import Warehouse

QUARANTINE = "quarantine"
FILE_STATUS_TABLE = "landing_files"
FILE_KEYS = ("target_table", "file_name")


def is_header() -> Column:
    """Return whether a record is the header (first record) of its file."""
    return F.col("record_no") == 1


@cache
def _validation_steps() -> ColumnSteps:
    record = F.col("record_text")
    fields = F.col("fields")
    values = F.col("texts")
    error = F.when(is_header(), None).when(is_misquoted(record, fields), "quoting")
    for table, schema in RAW_SCHEMAS.items():
        error = error.when(
            F.col("target_table") == table, detect_schema_error(values, schema)
        )
    return (
        {"fields": split_fields(record)},
        {"texts": field_texts(fields)},
        {"fault": error.otherwise("field_count")},
        {"record_text": F.when(F.isnotnull("fault"), record)},
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Add parsed field ``texts`` and a ``fault`` code: 'quoting', 'field_count', 'type' or null.

    Records are validated independently, so an unclosed quote never affects the next record. Headers
    are not validated, and a record for an unknown table fails the field count check. Only invalid
    records keep their ``record_text``.
    """
    return select_with_pushdown_barrier(
        apply_column_steps(records_df, _validation_steps()),
        [*records_df.columns, "texts", "fault"],
    )


@cache
def _raw_columns(table: str) -> list[Column]:
    return cast_fields(F.col("texts"), RAW_SCHEMAS[table])


def get_valid_rows(
    validated_df: DataFrame, table: str, *extra_columns: str
) -> DataFrame:
    """Return the valid records for one raw table, cast to its schema."""
    is_valid = (F.col("target_table") == table) & ~is_header() & F.isnull("fault")
    return validated_df.filter(is_valid).select(*extra_columns, *_raw_columns(table))


def route_records(validated_df: DataFrame, table: str) -> DataFrame:
    """Return the valid rows for a raw table, or all invalid records for the quarantine table."""
    if table == QUARANTINE:
        invalid_df = validated_df.filter(F.col("fault").isNotNull())
        return invalid_df.select(*SCHEMAS["landing_records"].names, "fault")
    return get_valid_rows(validated_df, table)


def compute_file_statuses(validated_df: DataFrame) -> DataFrame:
    """Return one status row per file. A file is rejected if any of its records is invalid."""
    is_valid = F.col("bad_records") == 0
    return (
        validated_df.groupBy(*FILE_KEYS)
        .agg(
            F.count_if(~is_header()).alias("records"),
            F.count("fault").alias("bad_records"),
            F.min(F.when(F.col("fault").isNotNull(), F.col("record_no"))).alias(
                "first_bad_record"
            ),
        )
        .withColumns(
            {
                "status": F.when(is_valid, "loaded").otherwise("rejected"),
                "loaded_rows": F.when(is_valid, F.col("records")).otherwise(0),
            }
        )
    )


def _materialize_validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(validate_records(read_table(spark, data_dir, "landing_records")))


def ingest_landing_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load only the files whose records are all valid, and return the status of every file."""
    warehouse = Warehouse(spark, warehouse_dir)
    validated_df = _materialize_validated_records(spark, data_dir)
    warehouse.replace(FILE_STATUS_TABLE, compute_file_statuses(validated_df))
    file_status_df = warehouse.read(FILE_STATUS_TABLE)
    rejected_files_df = file_status_df.filter(F.col("status") == "rejected").select(
        *FILE_KEYS
    )
    accepted_df = skew_join(validated_df, rejected_files_df, FILE_KEYS, "left_anti")
    map_concurrently(
        spark,
        lambda name: warehouse.replace(name, get_valid_rows(accepted_df, name)),
        RAW_SCHEMAS,
    )
    return file_status_df


def ingest_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all valid records, quarantine the invalid ones and return the quarantine table."""
    warehouse = Warehouse(spark, warehouse_dir)
    validated_df = _materialize_validated_records(spark, data_dir)
    map_concurrently(
        spark,
        lambda table: warehouse.replace(table, route_records(validated_df, table)),
        [*RAW_SCHEMAS, QUARANTINE],
    )
    return warehouse.read(QUARANTINE)


def ingest_booking_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid booking records as typed raw rows, with record id and file name for lineage."""
    records_df = read_table(spark, data_dir, "landing_records")
    validated_df = validate_records(
        records_df.filter(F.col("target_table") == "raw_bookings")
    )
    return get_valid_rows(validated_df, "raw_bookings", "record_id", "file_name")
