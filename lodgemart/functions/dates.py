"""Date parsing and repair.

Strings are rearranged into ISO format and cast. This is faster than using a date formatter and does
not depend on the session time zone or parser policy.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.functions.codes import map_values

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
ISO_DATE_START = r"^(?!0000)\d{4}-\d\d?-\d\d?(?:[ T]|\z)"


def date_literal(day: date) -> Column:
    """Return a date literal without the local time zone conversion that ``lit`` applies."""
    return F.lit(day.isoformat()).cast("date")


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def covers(self, col_name: str) -> Column:
        """Return whether the date column falls within the period, or null for a null date."""
        return F.col(col_name).between(
            date_literal(self.first), date_literal(self.last)
        )


def safe_date(text: Column) -> Column:
    """Parse YYYY-MM-DD with an optional time suffix, returning null for invalid dates."""
    return F.when(text.rlike(ISO_DATE_START), text.try_cast("date"))


def _has_layout(text: Column, fmt: str) -> Column:
    pattern = "[A-Za-z]{3}".join(
        re.sub("[YMD]", r"\\d", re.escape(part)) for part in fmt.split("Mon")
    )
    return (F.octet_length(text) == len(fmt)) & text.rlike(f"^{pattern}")


def _as_iso(text: Column, fmt: str) -> Column:
    def extract_field(token: str) -> Column:
        return F.substring(text, fmt.index(token) + 1, len(token))

    if "Mon" in fmt:
        month_numbers = {
            name: str(number) for number, name in enumerate(MONTHS, start=1)
        }
        month = map_values(F.lower(extract_field("Mon")), month_numbers)
    else:
        month = extract_field("MM")
    year, dash = extract_field("YYYY"), F.lit("-")
    return F.when(
        year != "0000", F.concat(year, dash, month, dash, extract_field("DD"))
    )


def date_layout(text: Column, formats: Sequence[str]) -> Column:
    """Return the first date format whose pattern matches the whole string, or null if none does.

    Formats consist of YYYY, MM or Mon, DD and ASCII separators, e.g. 'DD Mon YYYY'.
    """
    return F.coalesce(*[F.when(_has_layout(text, fmt), fmt) for fmt in formats])


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse a date in any of the formats. Return null if none matches or the date is invalid."""
    candidates = [F.when(_has_layout(text, fmt), _as_iso(text, fmt)) for fmt in formats]
    return F.coalesce(*candidates).try_cast("date")


def repair_end_date(end: Column, start: Column, days: Column) -> Column:
    """Replace an end date before ``start`` with ``start + days``, or null if out of range."""
    in_range = days.between(
        F.datediff(date_literal(date.min), start),
        F.datediff(date_literal(date.max), start),
    )
    repaired = F.when(in_range, F.date_add(start, days.cast("int")))
    return F.when(end < start, repaired).otherwise(end)


def year_month(col_name: str) -> Column:
    """Format a date column as YYYY-MM."""
    return F.substring(F.col(col_name).cast("string"), 1, 7)
