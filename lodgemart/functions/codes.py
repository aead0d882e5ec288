"""Map source code variants to canonical labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boolean representations used by the source systems.
BOOLEANS = {True: ("1", "yes", "true"), False: ("0", "no", "false")}


def map_values(value: Column, mapping: Mapping) -> Column:
    """Look up a value in a small mapping, returning null if it is not found.

    The mapping is embedded in the query plan. Store large mappings in a table and join them with
    :func:`lodgemart.operators.lookups.join_lookup`.
    """
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), value)


def map_codes(trimmed: Column, code_set: Mapping[object, Iterable[str]]) -> Column:
    """Map text to its canonical label, ignoring case. Return null if no variant matches."""
    labels = {
        variant: label for label, variants in code_set.items() for variant in variants
    }
    return map_values(F.lower(trimmed), labels)


def parse_bool(trimmed: Column, default: bool = False) -> Column:
    """Parse a boolean string, returning ``default`` for null or unrecognised values."""
    return F.coalesce(map_codes(trimmed, BOOLEANS), F.lit(default))
