"""Find, format and redact text spans using only built-in Spark functions.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
All functions operate on a single row and run in roughly linear time in the length of its text.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
_BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if nested lambdas reuse it."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute cumulative sums or maxima of non-negative numbers with a Hillis-Steele scan."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(exponents, values, scan_step)

    return let(numbers, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``.

    Each match is a span with its ``value`` and the context ``before`` and ``after`` it, truncated
    at adjacent matches. Null text has no matches. The pattern must not match the empty string.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _prefix_scan(offset_deltas, add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)


def redact(text: Column, spans: Column, marker: str) -> Column:
    """Replace each run of adjacent or overlapping spans in ``text`` with a single ``marker``.

    Spans must be sorted by start offset. Text with no spans, including null text, is unchanged.
    """

    # Spark locates a code point by scanning from the start of the string, so split long texts
    # into blocks.
    def slice_text(blocks: Column, start: Column, end: Column) -> Column:
        first, last = ((offset / _BLOCK_CHARS).cast("int") for offset in (start, end))
        segment = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return F.substring(segment, start % _BLOCK_CHARS + 1, end - start)

    def replace_spans(blocks: Column, max_ends: Column) -> Column:
        def build_fragment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            prefix = slice_text(blocks, prev_end, span["start"])
            return F.when(
                (i == 0) | (span["start"] > prev_end), F.concat(prefix, F.lit(marker))
            )

        suffix = slice_text(blocks, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_fragment), ""), suffix)

    redacted = let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0),
        lambda blocks: let(
            _prefix_scan(spans["end"], F.greatest),
            lambda ends: replace_spans(blocks, ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans that have a ``kind`` field as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def summarize_spans(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a digest of the base-kind spans, and all spans as a string."""
    base_spans = F.filter(spans, lambda span: span["kind"].isin(*base_kinds))

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
