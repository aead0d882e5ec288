"""Read WARC archives in parallel splits by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload.
However, real records form a single chain from the first byte of the file to the last, so:

1. each split is scanned for candidates: possible record start offsets and their successors;
2. pointer jumping within the split finds the exit offset of each candidate's chain;
3. pointer jumping across splits, using joins, finds where the chain from offset 0 enters each one;
4. each split reads only the candidates reachable from its entry offset.

A file with n splits takes log2(n) passes over about one row per split.
"""

import io
import re
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgemart.llm import tasks
from lodgemart.llm.tasks import Batches
from lodgemart.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    parse_record,
    find_next_record_offset,
)
from lodgemart.sources.scratch import materialize

RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, date string, url string, "
    "page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary"
)
_CANDIDATE_SCHEMA = (
    "path string, length long, split long, "
    "offsets array<long>, successors array<long>, exits array<long>"
)
_SPLITS_PER_TASK = 32


class CorruptArchiveError(ValueError):
    """Raised when the record chain from the start of a file does not reach its end."""


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``length`` of every ``.warc`` and ``.warc.gz`` file under a path."""
    reader = spark.read.format("binaryFile")
    files_df = reader.load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files_df.select("path", "length")


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield jump tables for 1, 2, 4, ... steps, clamped to the end of each chain in the split."""
    next_indices = np.searchsorted(offsets, successors)
    jump = np.where(np.isin(successors, offsets), next_indices, np.arange(len(offsets)))
    yield jump
    while not np.array_equal(next_jump := jump[jump], jump):
        yield (jump := next_jump)


def _scan_split(split: Mapping[str, Any], split_bytes: int) -> dict[str, np.ndarray]:
    compressed = split["path"].endswith(".gz")
    start = split["split"] * split_bytes
    magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
    with io.BufferedReader(tasks.open_file(split["path"]), 1 << 20) as stream:
        stream.seek(start)
        matches = re.finditer(
            re.escape(magic), stream.read(split_bytes + len(magic) - 1)
        )
        starts = [start + match.start() for match in matches]
        edges = [
            (pos, find_next_record_offset(stream, pos, split["length"], compressed))
            for pos in starts
        ]
    offsets, successors = (
        np.array([edge for edge in edges if edge[1]], np.int64).reshape(-1, 2).T
    )
    *_, tail_indices = _iter_jump_tables(offsets, successors)
    return {
        "offsets": offsets,
        "successors": successors,
        "exits": successors[tail_indices],
    }


def _find_entry_offsets(candidates_df: DataFrame, passes: int) -> DataFrame:
    """Return the ``path`` and ``offset`` where the chain from byte 0 enters each split."""
    join_keys = ["path", "offset"]
    edges_df = candidates_df.select(
        "path", F.inline(F.arrays_zip("offsets", "exits"))
    ).toDF(*join_keys, "target")
    reachable_df = candidates_df.where("split = 0").select(
        "path", F.lit(0).cast("long").alias("offset")
    )
    possible_entries_df = reachable_df.union(
        edges_df.select("path", "target").distinct()
    )
    edges_df = edges_df.join(possible_entries_df, join_keys, "left_semi")
    for _ in range(passes):
        edges_df = materialize(edges_df)
        reachable_df = materialize(
            reachable_df.union(
                reachable_df.join(edges_df, join_keys).select("path", "target")
            )
        )
        next_edges_df = edges_df.toDF("path", "target", "beyond")
        edges_df = edges_df.join(next_edges_df, ["path", "target"]).select(
            *join_keys, F.col("beyond").alias("target")
        )
    return reachable_df


def _find_record_boundaries(split: Mapping[str, Any], split_bytes: int) -> np.ndarray:
    """Return the split's entry offset and the end offset of each record reachable from it."""
    offsets, successors = (
        np.array(split[name], np.int64) for name in ("offsets", "successors")
    )
    is_reachable = offsets == split["entry"]
    for jump in _iter_jump_tables(offsets, successors):
        is_reachable[jump[is_reachable]] = True
    bounds = np.append(split["entry"], successors[is_reachable])
    if bounds[-1] < min((split["split"] + 1) * split_bytes, split["length"]):
        raise CorruptArchiveError(
            f"{split['path']} has no whole record at byte {bounds[-1]}"
        )
    return bounds


def _read_split(split: Mapping[str, Any], split_bytes: int) -> Iterator[list[dict]]:
    """Yield the split's records in batches of about ``split_bytes`` of payload."""
    path = split["path"]
    bounds = _find_record_boundaries(split, split_bytes).tolist()
    with tasks.open_file(path) as file:
        data = io.BytesIO(file.read_at(bounds[-1] - bounds[0], bounds[0]))
    records, buffered_bytes = [], 0
    for start, end in pairwise(bounds):
        record = parse_record(data.read(end - start), path.endswith(".gz"))
        records.append({"path": path, "offset": start, **record})
        buffered_bytes += len(record["payload"] or b"")
        if buffered_bytes >= split_bytes or end == bounds[-1]:
            yield records
            records, buffered_bytes = [], 0


def read_warc(archives_df: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read all records of the files listed by ``path`` and ``length``, as :data:`RECORD_SCHEMA`.

    ``.gz`` files must have one gzip member per record. Records may be of any size, and the result
    does not depend on ``split_bytes``. Empty files are skipped and the file list is deduplicated.
    A truncated or corrupt file fails the read instead of dropping records. Revisit records have a
    null ``payload``. ``page_id`` and ``refers_to`` are null in archives from other writers.
    """
    files_df = archives_df.select("path", "length").where("length > 0").distinct()
    last_split = F.expr(f"(length - 1) div {split_bytes}")
    num_splits, max_split_index = files_df.agg(
        F.sum(last_split + 1), F.max(last_split)
    ).first()
    cores = archives_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        (num_splits or 0) // _SPLITS_PER_TASK, min(num_splits or 1, 2 * cores)
    )
    splits_df = files_df.withColumn(
        "split", F.explode(F.sequence(F.lit(0), last_split))
    )
    candidate_arrow_schema, record_arrow_schema = (
        to_arrow_schema(StructType.fromDDL(schema))
        for schema in (_CANDIDATE_SCHEMA, RECORD_SCHEMA)
    )

    def scan_partition(batches: Batches) -> Batches:
        for batch in batches:
            for split in batch.to_pylist():
                scanned_split = split | _scan_split(split, split_bytes)
                yield pa.RecordBatch.from_pylist(
                    [scanned_split], candidate_arrow_schema
                )

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for split in batch.to_struct_array():
                for records in _read_split(split.as_py(), split_bytes):
                    yield pa.RecordBatch.from_pylist(records, record_arrow_schema)

    repartitioned_df = splits_df.repartition(num_partitions, "path", "split")
    candidates_df = materialize(
        tasks.map_batches(repartitioned_df, scan_partition, _CANDIDATE_SCHEMA)
    )
    entries_df = _find_entry_offsets(
        candidates_df, passes=(max_split_index or 0).bit_length()
    ).selectExpr("path", f"offset div {split_bytes} AS split", "offset AS entry")
    joined_df = candidates_df.drop("exits").join(entries_df, ["path", "split"])
    return tasks.map_batches(
        joined_df.repartition(num_partitions, "path", "split"),
        read_partition,
        RECORD_SCHEMA,
    )
