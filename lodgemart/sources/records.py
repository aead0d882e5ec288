"""Strict validation and casting of individual CSV records.

Spark's CSV parser tolerates stray quotes and padded numbers, and does not report why it rejects a
record. These functions validate a record against the standard dialect and return an error code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lodgemart.functions.numbers import EXPONENT, PLAIN_NUMBER
from lodgemart.sources.schemas import REAL, TEXT, WHOLE

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no quotes.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
NUMBER_PATTERNS = {
    WHOLE: r"^[+-]?[0-9]++\z",
    REAL: rf"^(?:{PLAIN_NUMBER}(?:{EXPONENT})?|NaN|-?Inf)\z",
}


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    matches = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), matches).otherwise(F.split(record, ","))


def is_misquoted(record: Column, fields: Column) -> Column:
    """Whether splitting skipped some of the text, as it does at a stray or unclosed quote."""
    return F.array_join(fields, ",") != record


def field_text(field: Column) -> Column:
    """Unquote and unescape a field. Only an unquoted empty field becomes null."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def field_texts(fields: Column) -> Column:
    """Apply :func:`field_text` to each field."""
    return F.transform(fields, field_text)


def cast_field(value: Column, schema_field: StructField) -> Column:
    """Cast a field value to its schema type. Empty or unparseable numbers become null."""
    if schema_field.dataType == TEXT:
        return value
    return F.when(
        value.rlike(NUMBER_PATTERNS[schema_field.dataType]),
        value.try_cast(schema_field.dataType),
    )


def has_type_mismatch(value: Column, schema_field: StructField) -> Column:
    """Return a filter condition matching non-empty values that cannot be cast to the field type."""
    return (value != "") & cast_field(value, schema_field).isNull()


def detect_schema_error(values: Column, schema: StructType) -> Column:
    """Return 'field_count' or 'type' if the values do not match the schema, otherwise null."""
    error = F.when(~F.array_size(values).eqNullSafe(len(schema)), "field_count")
    for index, schema_field in enumerate(schema):
        if schema_field.dataType != TEXT:
            error = error.when(
                has_type_mismatch(F.get(values, index), schema_field), "type"
            )
    return error


def cast_fields(values: Column, schema: StructType) -> list[Column]:
    """Cast a valid record's field values to the schema's columns by position."""
    return [
        cast_field(F.get(values, index), schema_field).alias(schema_field.name)
        for index, schema_field in enumerate(schema)
    ]
