"""Parallel reader for CSV files that may contain multi-line records.

Spark cannot split such a file, since a task that starts mid-file cannot know whether it is inside
a quoted field. However, a line opens or closes a multi-line record if and only if it has an odd
number of quotes, and opening and closing lines alternate. The file is therefore split as plain
text, those few boundary lines are paired, and only the lines in each pair's range are reassembled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.operators.merge import with_keys_of, without_keys_of
from lodgemart.operators.running import min_after, sum_before, with_running_aggregates
from lodgemart.operators.skew import skew_join
from lodgemart.sources.records import is_misquoted, split_fields
from lodgemart.sources.scratch import materialize

MALFORMED_RECORD_MESSAGE = "malformed record"
_LINE_KEYS = ["file", "line_no"]
_LINES_PER_CHUNK = 4096
_MAX_ERROR_SNIPPET_CHARS = 200


def raise_malformed_record(reason: str, detail: Column | str) -> Column:
    """Return an expression that fails the job with ``reason`` and a truncated ``detail``."""
    snippet = F.left(detail, F.lit(_MAX_ERROR_SNIPPET_CHARS))
    return F.raise_error(
        F.concat(F.lit(f"{MALFORMED_RECORD_MESSAGE}: {reason} "), snippet)
    )


def _read_and_classify_lines(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Read text lines and split them into those that need line numbers and standalone records.

    Line numbers are needed for possible headers and all lines of files with a multi-line record.
    """
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (quote_count % 2 == 1).alias("odd"),
        line.alias("line"),
    )
    file_stats = materialize(
        lines.withColumn(
            "place", F.when(F.col("block") == 0, F.monotonically_increasing_id())
        )
        .groupBy("file")
        .agg(
            F.bool_or("odd").alias("has_odd"),
            F.min_by(F.xxhash64("line"), "place").alias("head"),
        )
    )
    joined = lines.join(F.broadcast(file_stats), "file")
    needs_line_no = F.col("has_odd") | F.xxhash64("line").eqNullSafe(F.col("head"))
    lines_to_number = joined.filter(needs_line_no)
    standalone_lines = joined.filter(~needs_line_no)
    return lines_to_number.select(lines.columns), standalone_lines.select("line")


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    # Ids are consecutive within a block. Materialize them so that every consumer sees the same ids.
    with_ids = lines.withColumn("id", F.monotonically_increasing_id())
    materialized = materialize(with_ids, compression="zstd")
    block_stats = materialized.groupBy("file", "block").agg(
        F.min("id").alias("first_id"), F.count("*").alias("lines")
    )
    block_offsets = with_running_aggregates(
        materialize(block_stats),
        ["file"],
        ["block"],
        earlier=sum_before(F.col("lines")),
    ).select("file", "block", (F.col("earlier") + 1 - F.col("first_id")).alias("shift"))
    return skew_join(materialized, block_offsets, ["file", "block"], "inner").select(
        "file", (F.col("id") + F.col("shift")).alias("line_no"), "line", "odd"
    )


def _find_multiline_record_lines(numbered_lines: DataFrame) -> DataFrame:
    boundaries = with_running_aggregates(
        numbered_lines.filter("odd").select(
            "file", F.col("line_no").alias("opened_at")
        ),
        ["file"],
        ["opened_at"],
        odd_before=sum_before(F.lit(1)),
        closed_at=min_after(F.col("opened_at")),
    )
    record_end = F.coalesce(
        "closed_at", raise_malformed_record("unclosed quote in", "file")
    )
    chunk_start = F.col("first")
    chunk_range = F.sequence(
        chunk_start, F.least(chunk_start + _LINES_PER_CHUNK - 1, record_end)
    )
    return (
        boundaries.filter(F.col("odd_before") % 2 == 0)
        .withColumn(
            "first",
            F.explode(F.sequence("opened_at", record_end, F.lit(_LINES_PER_CHUNK))),
        )
        .withColumn("line_no", F.explode(chunk_range))
        .select(*_LINE_KEYS, "opened_at", "closed_at")
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multi-line record.

    Each line is validated first, so that two stray quotes fail the job before the lines between
    them are collected.
    """
    line, line_no = F.col("line"), F.col("line_no")
    balanced_line = F.concat(
        F.when(line_no > F.col("opened_at"), '"').otherwise(""),
        F.when(line_no < F.col("closed_at"), F.concat(line, F.lit('"'))).otherwise(
            _strip_trailing_cr(line)
        ),
    )
    quote_check = F.when(
        is_misquoted(balanced_line, split_fields(balanced_line)),
        raise_malformed_record("stray quote near", line),
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(line_no, quote_check.otherwise(line).alias("line")))
    )
    return lines.groupBy("file", "opened_at").agg(
        F.array_join(sorted_lines["line"], "\n")
    )


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV ``record`` under a path with an ``is_header`` flag and no trailing LF/CRLF."""
    lines_to_number, standalone_lines = _read_and_classify_lines(spark, path)
    numbered_lines = _with_line_numbers(lines_to_number)
    multiline_index = materialize(_find_multiline_record_lines(numbered_lines))
    lines = numbered_lines.drop("odd")
    multiline_records = _assemble_multiline_records(
        with_keys_of(lines, multiline_index, _LINE_KEYS).join(
            multiline_index, _LINE_KEYS
        )
    )
    records = (
        without_keys_of(lines, multiline_index, _LINE_KEYS)
        .union(multiline_records)
        .select("line", (F.col("line_no") == 1).alias("is_header"))
        .union(standalone_lines.withColumn("is_header", F.lit(False)))
    )
    return records.select(
        "is_header", _strip_trailing_cr(F.col("line")).alias("record")
    )
