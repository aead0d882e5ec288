"""Read and write CSV extracts: one file or directory per table, with a header in each file."""

import re
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lodgemart.operators.frames import select_with_pushdown_barrier
from lodgemart.parallel import map_concurrently
from lodgemart.sources import files
from lodgemart.sources.csv_records import (
    MALFORMED_RECORD_MESSAGE,
    read_records,
    raise_malformed_record,
)
from lodgemart.sources.records import (
    field_text,
    is_misquoted,
    has_type_mismatch,
    split_fields,
    cast_field,
)
from lodgemart.sources.schemas import REAL, SCHEMAS, TEXT
from lodgemart.sources.scratch import temporary_scratch
from lodgemart.sources.warehouse import Warehouse

ROWS_PER_FILE = 1_000_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class MalformedExtract(ValueError):
    """Raised when an extract does not conform to the expected CSV dialect."""


def extract_path(extract_dir: str, table: str) -> str:
    """Return the path of a table's extract."""
    return f"{extract_dir}/{table}.csv"


def extract_fingerprints(
    spark: SparkSession, extract_dir: str, tables: Iterable[str]
) -> dict[str, str]:
    """Fingerprint each table's extract for change detection. Raise if one is missing or empty."""
    fingerprints = map_concurrently(
        spark, lambda t: files.fingerprint(spark, extract_path(extract_dir, t)), tables
    )
    for table, fingerprint in fingerprints.items():
        if fingerprint is None:
            raise FileNotFoundError(
                f"the extract {extract_path(extract_dir, table)} is missing"
            )
    return fingerprints


def write_extract(
    df: DataFrame,
    extract_dir: str,
    table: str,
    rows_per_file: int = ROWS_PER_FILE,
    gzip: bool = False,
) -> None:
    """Write a DataFrame as a CSV extract that round-trips exactly through :func:`read_extract`.

    With ``gzip`` the files are much smaller but not splittable, so each is read by a single task.
    """
    formatted_doubles = {
        column.name: F.replace(
            F.col(column.name).cast(TEXT), F.lit("Infinity"), F.lit("Inf")
        )
        for column in df.schema
        if column.dataType == REAL
    }
    (
        df.withColumns(formatted_doubles)
        .write.options(
            header=True, escape='"', lineSep="\n", maxRecordsPerFile=rows_per_file
        )
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .options(**(_GZIP_OPTIONS if gzip else {}))
        .csv(extract_path(extract_dir, table))
    )


def read_extract(spark: SparkSession, extract_dir: str, table: str) -> DataFrame:
    """Read an extract recursively, mapping fields to its declared schema by position.

    Each record may end in LF or CRLF, and blank lines are skipped. Any malformed record fails the
    job: one that is not UTF-8, has a stray quote, has a carriage return outside quotes, or has the
    wrong number or types of fields. Headers are not validated against the schema.
    """
    schema = SCHEMAS[table]
    record = F.col("record")
    fields = F.col("fields")
    is_data_row = ~F.col("is_header") & (record != "")
    has_unquoted_cr = F.exists(
        fields, lambda field: field.contains("\r") & ~field.startswith('"')
    )
    validated_fields = (
        F.when(~F.is_valid_utf8(record), raise_malformed_record("not UTF-8:", record))
        .when(
            is_misquoted(record, fields),
            raise_malformed_record("stray quote in", record),
        )
        .when(
            record.contains("\r") & has_unquoted_cr,
            raise_malformed_record("bare carriage return in", record),
        )
        .when(
            is_data_row & (F.size(fields) != len(schema)),
            raise_malformed_record("wrong field count in", record),
        )
        .when(is_data_row, fields)
    )
    records = read_records(spark, extract_path(extract_dir, table))
    validated = records.withColumn("fields", split_fields(record)).withColumn(
        "sound", validated_fields
    )
    data_rows = select_with_pushdown_barrier(validated, ["sound"]).filter(
        F.isnotnull("sound")
    )
    string_cols = {
        name: field_text(F.get("sound", i)) for i, name in enumerate(schema.names)
    }
    typed_cols = [_cast_or_fail(F.col(column.name), column) for column in schema]
    return data_rows.withColumns(string_cols).select(typed_cols)


def _cast_or_fail(text: Column, column: StructField) -> Column:
    if column.dataType == TEXT:
        return text.alias(column.name)
    type_check = F.when(
        has_type_mismatch(text, column),
        raise_malformed_record(f"{column.name} cannot be", text),
    )
    return type_check.otherwise(cast_field(text, column)).alias(column.name)


def load_extracts(
    warehouse: Warehouse, extract_dir: str, tables: Iterable[str], **notes: object
) -> dict[str, int]:
    """Overwrite tables with their extracts and return each table's new row count.

    Nothing is loaded if an extract is missing. A table whose load fails keeps its existing rows.
    """
    spark = warehouse.spark

    def load_table(table: str) -> int:
        try:
            with temporary_scratch(spark):
                warehouse.replace(
                    table, read_extract(spark, extract_dir, table), **notes
                )
        except (PySparkException, Py4JJavaError) as error:
            if match := re.search(f"{MALFORMED_RECORD_MESSAGE}: .*", str(error)):
                raise MalformedExtract(
                    f"{extract_path(extract_dir, table)}: {match[0]}"
                ) from error
            raise
        return warehouse.row_count(table)

    return map_concurrently(
        spark, load_table, extract_fingerprints(spark, extract_dir, tables)
    )
