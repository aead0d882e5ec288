"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel hashed in place of null. Keys already stored downstream depend on this exact string.
NULL_TEXT = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*values: Column) -> Column:
    """Return a deterministic, non-null key: the hex MD5 of the values as strings joined by '-'."""
    parts = [F.coalesce(value.cast("string"), F.lit(NULL_TEXT)) for value in values]
    return F.md5(F.concat_ws("-", *parts))


def member_key(name: str) -> Column:
    """Return the surrogate key of a default dimension member, such as the guest customer."""
    return surrogate_key(F.lit(name))
