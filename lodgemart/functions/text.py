"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's trim removes only U+0020.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Punctuation treated as a word boundary for title casing, in addition to whitespace.
WORD_DELIMITERS = r"""\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-"""
# Valid email format: name@host.domain, with no ASCII whitespace.
EMAIL_PATTERN = r"^[^@ \t\n\f\r]+@[^@ \t\n\f\r]+\.[^@ \t\n\f\r]+\z"

_TITLE_CASE_PATTERN = r"^[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+)*+\z"


def trim_ws(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    text = F.col(text) if isinstance(text, str) else text
    # Trimming with a character set is slow, so skip it when both ends are printable ASCII bytes.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def has_text(col_name: str) -> Column:
    """Return a filter condition that keeps rows where the column is neither null nor empty."""
    return F.col(col_name) != ""


def title_case(text: Column) -> Column:
    """Capitalise each word, treating punctuation as a boundary: 'walk-in' becomes 'Walk-In'."""
    words = F.transform(
        F.split(text, rf"(?<=[\p{{IsWhite_Space}}{WORD_DELIMITERS}])"),
        lambda word: F.concat(
            F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2)))
        ),
    )
    # ASCII fast path: initcap is twice as fast but only splits on spaces, so temporarily insert
    # "_ " after the other delimiters. The marker is unambiguous because "_" is itself a delimiter.
    marked = F.regexp_replace(text, rf"[\t-\r{WORD_DELIMITERS}]", "$0_ ")
    return (
        F.when(text.rlike(_TITLE_CASE_PATTERN), text)
        .when(
            F.length(text) == F.octet_length(text),
            F.replace(F.initcap(marked), F.lit("_ ")),
        )
        .otherwise(F.array_join(words, ""))
    )


def as_label(trimmed: Column) -> Column:
    """Convert trimmed text to title case, returning null if it is empty."""
    return F.when(trimmed != "", title_case(trimmed))


def clean_email(text: Column | str) -> Column:
    """Normalize an email address by trimming, removing internal spaces and lowercasing."""
    return F.lower(F.replace(trim_ws(text), F.lit(" ")))


def is_valid_email(email: Column) -> Column:
    """Return whether a cleaned email address has a valid format. Null yields false."""
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))


def digits_of(text: Column | str) -> Column:
    """Extract the ASCII digits from a string, such as a phone number in any format."""
    return F.regexp_replace(text, "[^0-9]+", "")
